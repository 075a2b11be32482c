"""Mix sources to target weights with exact token budgets.

Every source gets a share of all words by weight. A source is never repeated more than
``max_epochs`` times: its target stops there, and what it leaves is shared again by
weight. Within a source, documents stand in the order of a random key derived by hashing;
running totals over that order decide what the last, partial epoch takes. Keys are
uniform, so equal key ranges hold equal shares of a source, and a source with a third of
all rows is spread over as many tasks as any other data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmap.llm.ordering import EARLIER, running_totals
from trailmap.llm.tables import stored

WHITE_SPACE = r"[ \t-\r]"
WORD = r"[^ \t-\r]+"

_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source in ``sizes``.

    Sources take ``weights`` in turn, in the order of their names with null last. Targets
    are ``min(max_epochs * size, level * weight)``. The level at which they add up to all
    words is the highest of those reached by capping the sources one after another, in
    the order in which a rising level meets their caps.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one"))
    placed = running_totals(sources, [F.col("source").asc_nulls_last()], {"place": "one"})
    turn = F.get(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int"))
    placed = placed.withColumns({"weight": turn, "cap": F.col("source_size") * max_epochs})
    met = [F.col("cap") / F.col("weight"), F.col("place")]
    capped = stored(running_totals(placed, met, {"caps": "cap", "weights": "weight"}))
    words, shares = capped.agg(F.sum("source_size"), F.sum("weight")).first()
    reached = (F.lit(words or 0) - F.col("caps")) / (F.lit(shares or 1) - F.col("weights"))
    level = capped.agg(F.max(reached)).first()[0] or 0.0
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    return capped.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 7
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its other columns pass through,
    except that columns named like the added ones are replaced. ``taken`` counts the words
    that the mix takes from a row: whole epochs, then the rest of the source's budget in
    the order of the keys, so that the last document is taken in part. Rows without words
    take 0, repeated rows count each, a null source is a source of its own, and an empty
    table gives an empty result.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    keyed = docs.drop("source_size", "target", "taken").withColumns(
        {
            "size": word_count(F.col("text")),
            "_key": key,
            "_range": F.shiftrightunsigned(key, 64 - _RANGE_BITS),
            "_name": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        }
    )
    sizes = stored(keyed.groupBy("source", "_name", "_range").agg(F.sum("size").alias("size")))
    targets = source_targets(sizes, weights, max_epochs).withColumn(
        "_name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    by_range = Window.partitionBy("_name").orderBy("_range").rowsBetween(*EARLIER)
    starts = (
        sizes.withColumn("_start", F.coalesce(F.sum("size").over(by_range), F.lit(0)))
        .drop("source", "size")
        .join(targets.drop("source"), "_name")
    )
    inside = Window.partitionBy("_name", "_range").orderBy("_key", "doc_id", "size").rowsBetween(*EARLIER)
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(budget, "source_size")), F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("_start") - F.col("_inside")
    return (
        keyed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, ["_name", "_range"])
        .withColumn("taken", epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
        .drop("_key", "_range", "_name", "_inside", "_start")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix, with the columns of ``docs``.

    A document stands there once for each whole epoch. If the budget of its source ends
    within it, one more copy holds only its first words, and ``n_chars`` follows the text.
    Documents that give no word are left out.
    """
    plan = mix_sources(docs.select("*", F.struct("*").alias("_row")), **options).where("taken > 0")
    copies = plan.select(
        "_row.*",
        F.explode(
            F.concat(
                F.array_repeat(F.lit(0), F.floor(F.col("taken") / F.col("size")).cast("int")),
                F.filter(F.array((F.col("taken") % F.col("size")).cast("int")), lambda n: n > 0),
            )
        ).alias("_words"),
    )
    words = F.slice(F.split("text", f"(?<={WHITE_SPACE})(?={WORD})"), 1, F.col("_words"))
    copies = copies.withColumn("text", F.when(F.col("_words") > 0, F.array_join(words, "")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        copies = copies.withColumn(
            "n_chars", F.when(F.col("_words") > 0, F.length("text")).otherwise(F.col("n_chars"))
        )
    return copies.select(*docs.columns)
