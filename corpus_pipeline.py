"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns a table. ``run`` writes
each result as Parquet in the shared checkpoint folder and reads it again for the next
stage, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm import language_id, mixing, packing, simhash, toxicity
from trailmap.llm.queries import byte_tokenizer
from trailmap.llm.tables import read_corpus, stored

#: Language scores below this mean that no learned language prevails in a text. All else counts
#: for "undetermined", so the cut holds for any number of languages, also for a single one.
LEAST_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity model does not predict to be toxic."""
    model = toxicity.fit_toxicity_model(docs, read_corpus(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_without_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in which the language model recognises a language."""
    found = language_id.predict_language(docs, language_id.fit_language_model(docs, know_others=True))
    recognised = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(recognised).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.one_of_each(docs, shingle=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, keep or cut documents so that every source has its share of words."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mix and give every piece its place in a training sequence."""
    return packing.pack_pieces(stored(packing.tokenized_pieces(docs, byte_tokenizer())))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
