"""Corpus operators on small made-up texts, against plain versions and exact round trips."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from trailmap.llm import language_id, licenses, merkle, mixing, ngram_scores, packing, simhash, toxicity, url_filter
from trailmap.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with near copies, ties, a repeated row, nulls and clashing columns."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 3, 40, 400]))) for _ in range(60)]
    texts += [texts[2], texts[2] + " end", None, "", " \n\t", "x" * 30_000, "word " * 9_000]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, "a", "b") for i, t in enumerate(texts)]
    return stored(spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(4))


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_pieces(stored(packing.tokenized_pieces(docs, path, 256)), 256).collect()
    reference = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces, sequences = {}, {}
    for r in packed:
        pieces.setdefault(r.doc_id, {})[r.piece] = r
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = b"".join(bytes(pieces[doc_id][i].tokens) for i in range(len(pieces[doc_id])))
        assert np.frombuffer(ids, "<u4")[:-1].tolist() == reference.encode(text, add_special_tokens=False).ids
        assert reference.decode(np.frombuffer(ids, "<u4")[:-1].tolist(), skip_special_tokens=False) == text
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 256 + 1


def test_packing_takes_long_white_space_and_special_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + " b", "one <|endoftext|> two<|endoftext|>", " \n x"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    reference = Tokenizer.from_file(path)
    for row in packing.tokenized_pieces(table, path, 1 << 30).collect():
        ids = np.frombuffer(bytes(row.tokens), "<u4").tolist()
        assert ids == [*reference.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]


def test_sources_without_words_get_nothing(spark):
    rows = [(1, "two words", "a"), (2, "", "b"), (3, None, "b"), (4, " ", None)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.taken for r in found} == {1: 2, 2: 0, 3: 0, 4: 0}


def test_mixing_meets_every_target_exactly(docs):
    rows = mixing.mix_sources(docs).collect()
    taken, size, target = {}, {}, {}
    for r in rows:
        assert r["size"] == len((r.text or "").encode().split()) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        size[r.source] = size.get(r.source, 0) + r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] + 1e-6 for s in size)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-3
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


def test_simhash_groups_equal_brute_force(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = {i: r.fingerprint & (2**64 - 1) for i, r in found.items()}
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
    assert {i: r.component_id for i, r in found.items()} == group
    assert simhash.one_of_each(docs).count() == len(set(group.values()))


def test_null_and_shared_ids_lose_no_distinct_text(spark):
    draw = random.Random(8)
    a, b, c, d = (" ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(60)) for _ in range(4))
    rows = [(None, a), (None, b), (1, c), (1, d), (2, d), (0, c), (None, c), (1, d)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, None), (b, None), (c, 0), (d, 1)])


def test_grid_finds_all_links_between_close_fingerprints(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in centres for _ in range(12)}
    nodes = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(nodes, "id long, fingerprint long"))
    from trailmap.llm.components import components

    reached = {r.id: r.component_id for r in components(links).collect()}
    values = [p for _, p in nodes]
    group = list(range(len(values)))
    for _ in range(12):
        group = [min(group[j] for j, q in enumerate(values) if ((p ^ q) & (2**64 - 1)).bit_count() <= 3) for p in values]
    assert [reached.get(i, i) for i in range(len(values))] == group


def test_trees_tell_equal_texts_and_locate_edits(spark):
    one = "Title\n\nfirst line\nsecond line\n\nlast part"
    rows = [(one, one), (one, one.replace("second", "other")), ("", None), ("a  b", "a b")]
    table = spark.createDataFrame(rows, "a string, b string")
    a, b = merkle.merkle_tree(F.col("a")), merkle.merkle_tree(F.col("b"))
    near = merkle.likeness(merkle.leaves(a), merkle.leaves(b)).alias("near")
    same = (merkle.as_text(a) == merkle.as_text(b)).alias("same")
    found = table.select(near, same, merkle.changed_paragraphs(a, b).alias("changed")).collect()
    assert [r.same for r in found] == [True, False, True, False]
    assert found[0].near == found[2].near == 1 and 0 < found[1].near < 1
    assert [tuple(c) for c in found[1].changed] == [(1, 1)]


def test_one_more_word_changes_few_passages(spark):
    """Made-up paragraphs of every length from short to long, with a word put in at each of several places."""
    draw, rows = random.Random(8), []
    for size in [*range(60, 76), 400, 3000]:
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(size)]
        for at in (0, size // 2, size):
            rows.append((" ".join(words), " ".join([*words[:at], "more", *words[at:]])))
    leaves = [merkle.leaves(merkle.merkle_tree(F.col(c))) for c in "ab"]
    near = [r.near for r in spark.createDataFrame(rows, "a string, b string").select(merkle.likeness(*leaves).alias("near")).collect()]
    assert len(near) == len(rows) and 0.9 < min(near) and max(near) < 1


def test_url_rules_take_the_longest_fit(spark):
    rules = (url_filter.Rule("allow", "org/"), url_filter.Rule("block", "a.org/x"))
    urls = ["http://A.org/x1?q", "http://b.org/", "http://borg/", "http://m.a.org/X", None, "no scheme", "http://a.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found[0] == ("a.org", "/x1", "a.org/x", "block") and found[1][2:] == ("org/", "allow")
    assert found[2][2] is None and found[3][2:] == ("org/", "allow") and found[6][:3] == ("a.org", "", None)
    assert found[4] == found[5] == ("", "", None, "allow")


def test_language_network_learns_held_out_texts(spark):
    draw = random.Random(1)
    kinds = {"aa": ["tak", "mor", "lin"], "bb": ["scho", "wux", "fee"]}
    texts = [(i, " ".join(draw.choices(kinds[k], k=30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    net = language_id.fit_language_model(table.where("doc_id < 80"))
    rest = table.where("doc_id >= 80").unionByName(spark.createDataFrame([(900, None, None), (901, "12 !", None)], table.schema))
    found = language_id.predict_language(rest, net).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    assert language_id.fit_language_model(table.where("doc_id < 0")) is None


@pytest.mark.parametrize("learned", [["aa"], ["aa", "bb"]])
def test_texts_without_a_learned_language_go(spark, learned):
    """Languages of made-up syllables; ``cc`` is never labelled, and ``zz`` is random letters."""
    draw = random.Random(4)
    syllables = {"aa": ["tak", "mor", "lin", "esa"], "bb": ["scho", "wux", "fee", "irg"], "cc": ["pyv", "oud", "qib", "jaz"]}
    texts = [(k, " ".join("".join(draw.choices(syllables[k], k=2)) for _ in range(60))) for k in [*learned, "cc"] * 40]
    texts += [("zz", "".join(draw.choices("abcdefghijklmnopqrstuvwxyz    ", k=400))) for _ in range(40)]
    rows = [(i, text, k if k in learned else None, k) for i, (k, text) in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, kind string")
    kept = corpus_pipeline.drop_without_language(spark, table, "").groupBy("kind").count().collect()
    assert {r["kind"]: r["count"] for r in kept} == dict.fromkeys(learned, 40)


def test_capitals_count_alike_in_short_and_long_texts():
    place = toxicity.FEATURES.index("capitals")
    short, long = (toxicity.features("mIxEd words " * n, frozenset())[place] for n in (10, 100))
    assert short == long == 0.2


def test_toxicity_learns_marked_words(spark):
    """The insult below is invented; every third text holds it."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(400)]
    rows = [(i, " ".join(draw.choices(words, k=40) + ["zorkface"] * (2 if i % 3 == 0 else 0)), int(i % 3 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(table.select("doc_id", "text"), table.where("doc_id < 700").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(table.where("doc_id >= 700"), model).collect()
    assert sum(r.predicted == r.toxic for r in found) >= 0.97 * len(found)


@pytest.mark.parametrize("order, spread", [(1, {}), (2, {}), (3, {"words_in_group": 900, "grams_in_bucket": 300}), (4, {})])
def test_language_model_scores_equal_a_plain_count(docs, order, spread):
    rows = {(r.doc_id, r.text): ["<s>", *ngram_scores.words(r.text)] for r in docs.collect()}
    table = docs.dropDuplicates(["doc_id"])

    def grams(words: list[str]) -> Counter:
        return Counter(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))

    everywhere = sum(map(grams, rows.values()), Counter())
    total = sum(len(words) - 1 for words in rows.values())
    found = {r.doc_id: r for r in ngram_scores.score_documents(table, order, **spread).collect()}
    assert len(found) == len(rows)
    for (doc_id, _), words in rows.items():
        own, score = grams(words), 0.0
        for i in range(1, len(words)):
            gram, share = tuple(words[max(0, i + 1 - order) : i + 1]), 1.0
            while len(gram) > 1 and everywhere[gram] == own[gram]:
                gram, share = gram[1:], share * 0.4
            others = max(1, everywhere[gram] - own[gram])
            score += np.log(share * others / (everywhere[gram[:-1]] - own[gram[:-1]] if gram[1:] else total))
        assert found[doc_id].n_words == len(words) - 1
        assert abs(found[doc_id].log_score - score) < 1e-6 * max(1, abs(score))


def test_private_words_gain_nothing_from_repetition(spark):
    rows = [(0, "zug " * 10_000), (1, "nib"), (2, "some other words"), (None, None), (2, "some other words")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.n_words, r.mean_log_score) for r in ngram_scores.score_documents(table, order=1).collect()]
    scores = {doc_id: score for doc_id, _, score in found}
    assert abs(scores[0] - scores[1]) < 1e-9 and scores[None] is None
    assert sorted(n for _, n, _ in found) == [0, 1, 3, 3, 10_000]


def test_licenses_come_from_the_text_or_the_nearest_directory(spark):
    rows = [
        ("LICENSE", "Released under the MIT License"),
        ("a/COPYING", "Licensed under the Apache License, Version 2.0"),
        ("a/b/c.py", "code without a notice"), ("d.py", None), ("a/e.py", "# text\nLicensed under CC BY 4.0\nmore"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    found = {r.path: (r.license, r.inherited_from) for r in found}
    assert found["a/b/c.py"] == ("Apache-2.0", "a") and found["d.py"] == ("MIT", "")
    assert found["a/e.py"] == ("CC-BY-4.0", None) and found["LICENSE"] == ("MIT", None)


def test_notices_are_told_from_their_neighbours():
    finder = licenses.NoticeFinder(licenses.TEMPLATES, 10_000, {"the": 9000, "of": 8000, "under": 300, "license": 250}, 0.7)
    for name, notices in licenses.TEMPLATES.items():
        assert [finder.best(f"some text\n\n{n}.\n\nmore")[1] for n in notices] == [name] * len(notices)
    header = "it under the terms of the GNU Lesser\nGeneral Public License as published by the Free Software\n"
    conditions = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    bsd = f"Copyright 2020 A. All rights reserved.\n\n{conditions} the following conditions\nare met:\n"
    for text, name in {
        "# SPDX-License-Identifier: MIT": "MIT",
        "/* SPDX-License-Identifier: (gpl-2.0-or-later OR MIT) */": "(GPL-2.0 OR MIT)",
        "Copyright 2020 Somebody. All rights reserved.": "All-Rights-Reserved",
        f"you can redistribute it and/or modify\n{header}Foundation; either version 2.1 of the License": "LGPL-2.1",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nGNU Lesser General Public License version 3": "GPL-2.0",
        "Licensed under the Apache License, Version 7": "Apache",
        "Licensed under the Walnut License": None,
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1991": "LGPL-2.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1991": "GPL-2.0",
        "Licensed under either of Apache License, Version 2.0 or MIT license": "Apache-2.0 OR MIT",
        "GNU Free Documentation License\nVersion 1.2, November 2002": "GFDL-1.2",
        "The Artistic License 2.0\n\nCopyright (c) 2000-2006": "Artistic-2.0",
        'The "Artistic License"\n\nPreamble': "Artistic",
        "\n".join(f"{header}Foundation, either version 3 of the License".split()): "LGPL-3.0",
        bsd: "BSD-2-Clause",
        f"{bsd}\nNeither the name of A may be used to endorse products": "BSD-3-Clause",
    }.items():
        assert finder.best(text)[1] == name, text


def test_reserved_files_inherit_no_license(spark):
    rows = [("LICENSE", "Released under the MIT License"), ("a.txt", "words\nAll rights reserved.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {"LICENSE": "MIT", "a.txt": "All-Rights-Reserved"}


def test_empty_tables_give_empty_results(docs):
    none = stored(docs.where("doc_id < 0"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack_pieces(stored(packing.tokenized_pieces(none, path))).count() == 0
    assert mixing.mix_sources(none).count() == simhash.near_duplicates(none).count() == 0
    assert ngram_scores.score_documents(none).count() == 0
    assert language_id.predict_language(none, None).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity_model(none, none.selectExpr("doc_id", "0 AS toxic"))).count() == 0
