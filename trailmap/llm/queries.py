"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm import (
    alignment,
    importance,
    language_id,
    mixing,
    ngram_scores,
    packing,
    personal_data,
    simhash,
    toxicity,
    url_filter,
    vector_groups,
)
from trailmap.llm.tables import read_corpus, stored

#: Host and path rules for the crawl; anything else is judged by the learned models.
URL_RULES = (
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
)


def byte_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of at most 2048 tokens."""
    pieces = packing.tokenized_pieces(read_corpus(spark, data_dir, "documents"), byte_tokenizer())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack_pieces(stored(pieces))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_corpus(spark, data_dir, "documents"), shingle=3, max_bits=3)
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def _remainder(divisor: int) -> Column:
    """The checksum of a document's id as text, by which rows are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    net = language_id.fit_language_model(docs.where(~held_out))
    found = language_id.predict_language(docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    model = toxicity.fit_toxicity_model(docs, read_corpus(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector among those with its label."""
    return vector_groups.near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by learned models."""
    return url_filter.judge_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document is for a three-word model of the rest of the corpus."""
    return ngram_scores.score_documents(read_corpus(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document, with a digest of the kinds with a fixed pattern."""
    found = personal_data.find_personal_data(read_corpus(spark, data_dir, "documents"))
    fixed = personal_data.KINDS[:4]

    def printed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*fixed))
    digest = F.sha2(printed(base), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, fixed), digest, printed(F.col("spans")).alias("spans"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return importance.resample(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the word-piece vocabulary line up in every document."""
    files = byte_tokenizer(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = alignment.align_tokens(read_corpus(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rated = alignment.link_statistics(aligned.withColumn("groups_sha256", digest).drop("groups"))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return rated.select("doc_id", *columns)
