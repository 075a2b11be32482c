"""URL filtering by rules, and by character Markov models where no rule fits.

Two models learn from URLs that are known to be accepted or rejected. The probability of a
character after its context mixes the counts of longer and shorter contexts, so contexts
are as long as the data supports. A URL's score is the mean difference of the two log
likelihoods per character. The cut between scores is calibrated on known URLs that the
models have not seen.

Counts, probabilities and scores are groupings and joins on short character sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmap.llm.tables import stored

#: Parts of host names that mark a URL as a rejected example, unless a caller passes others.
REJECTED_TERMS = ("adult", "bets", "casino", "porn", "spam", "viagra", "xxx")

_START = "\x02"


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with its subdomains and paths with a beginning."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.place.partition("/")
        own = (host == name) | F.endswith(host, F.lit(f".{name}"))
        return own & F.startswith(path, F.lit(slash + start))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty for null or without ``://``."""
    found = F.position(F.lit("://"), url)
    rest = F.when(found > 0, F.substr(url, found + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def with_rules(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule``, and its ``ruling``."""
    host, path = host_and_path(F.col("url"))
    ranked = sorted(rules, key=lambda r: (-len(r.place), r.place))
    fits = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.place), F.lit(r.verdict))) for r in ranked]
    fitting = F.coalesce(*fits, F.lit(None).cast("struct<col1: string, col2: string>"))
    placed = pages.withColumns({"host": host, "path": path}).withColumn("_rule", fitting)
    return placed.withColumns({"rule": F.col("_rule.col1"), "ruling": F.col("_rule.col2")}).drop("_rule")


def character_scores(grams: DataFrame, order: int, prior: float = 2.0) -> DataFrame:
    """``gram`` and ``score``, the log ratio of its last character's two probabilities.

    ``grams`` has every sequence of ``order + 1`` characters with the times it occurs in
    ``accepted`` and ``rejected`` URLs. Each context length adds its counts to ``prior``
    times the probability of the next shorter one; the shortest starts from even odds.
    """
    shorter = None
    for length in range(1, order + 2):
        gram = F.right("gram", F.lit(length))
        counts = grams.groupBy(gram.alias("gram")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
        context = Window.partitionBy(F.left("gram", F.lit(length - 1)))
        counts = counts.withColumns({"all_a": F.sum("a").over(context), "all_r": F.sum("r").over(context)})
        if shorter is None:
            counts = counts.withColumns({"low_a": F.lit(1 / 256), "low_r": F.lit(1 / 256)})
        else:
            counts = counts.withColumn("tail", F.right("gram", F.lit(length - 1))).join(shorter, "tail")
        shorter = counts.select(
            F.col("gram").alias("tail"),
            ((F.col("a") + prior * F.col("low_a")) / (F.col("all_a") + prior)).alias("low_a"),
            ((F.col("r") + prior * F.col("low_r")) / (F.col("all_r") + prior)).alias("low_r"),
        )
    return shorter.select(F.col("tail").alias("gram"), F.log(F.col("low_a") / F.col("low_r")).alias("score"))


def calibrated_cut(known: DataFrame) -> float:
    """The score from which URLs count as accepted, by the best mean of both hit rates.

    ``known`` has ``score`` and ``accepted`` (boolean). Scores are counted in bins of 0.01
    between -10 and 10, so the driver sees at most 2001 rows. Without both kinds it is 0.
    """
    bins = F.round(F.least(F.greatest("score", F.lit(-10.0)), F.lit(10.0)) * 100).cast("int")
    counted = known.where("score is not null").groupBy(bins.alias("bin")).agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")
    )
    rows = sorted((r["bin"], r["a"], r["r"]) for r in counted.collect())
    all_a, all_r = sum(a for _, a, _ in rows), sum(r for _, _, r in rows)
    if not all_a or not all_r:
        return 0.0
    best, cut, above, below = 1.0, 0.0, all_a, 0
    for place, a, r in rows:
        above, below = above - a, below + r
        if above / all_a + below / all_r > best:
            best, cut = above / all_a + below / all_r, (place + 0.5) / 100
    return cut


def judge_urls(
    pages: DataFrame, rules: tuple[Rule, ...], rejected_terms: tuple[str, ...] = REJECTED_TERMS, order: int = 4
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page.

    The rule decides where one fits. Rejected examples for the models are the pages that a
    rule blocks and those whose host has one of ``rejected_terms``; all others are accepted
    examples, for a crawl is mostly sound. Half of the URLs, by hash, train the models and
    half calibrate the cut that pages without a rule must reach to be allowed. A URL
    without host and path has no score and is allowed. ``page_id`` must tell different URLs apart;
    repeated rows return a row each. Extra columns are ignored.
    """
    placed = with_rules(pages.select("page_id", "url"), rules)
    bad = F.rlike("host", F.lit("|".join(rejected_terms))) if rejected_terms else F.lit(False)
    accepted = ~bad & (F.coalesce("ruling", F.lit("allow")) == "allow")
    placed = stored(
        placed.withColumns({"accepted": accepted, "learn": F.pmod(F.xxhash64("host", "path"), F.lit(2)) == 0}).drop("url")
    )
    text = F.concat(F.lit(_START * order), "host", "path")
    places = F.sequence(F.lit(1), F.length("text") - order)
    grams = (
        placed.where("host != '' or path != ''")
        .withColumn("text", text)
        .withColumn("at", F.explode(places))
        .withColumn("gram", F.substr("text", F.col("at"), F.lit(order + 1)))
    )
    counts = grams.groupBy("gram").agg(
        F.count_if(F.col("learn") & F.col("accepted")).alias("accepted"),
        F.count_if(F.col("learn") & ~F.col("accepted")).alias("rejected"),
    )
    model = stored(character_scores(stored(counts), order))
    scores = grams.select("page_id", "gram").join(model, "gram").groupBy("page_id").agg(F.avg("score").alias("score"))
    scores = stored(scores)
    scored = placed.join(scores, "page_id", "left")
    cut = calibrated_cut(scored.where("not learn"))
    learned = F.when(F.col("score") < cut, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruling", learned).alias("verdict"), "score")
