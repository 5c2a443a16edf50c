"""Accept or reject web addresses by rules, and by character language models where no rule fits.

A rule is a host with the start of a path; it fits that host and all its
subdomains, and the longest fitting rule decides.  The addresses that rules
accept and reject train one character model each: variable-order Markov models
that back off smoothly from two characters of context to one and none.  Every
other address gets the mean over its characters of the models' log-likelihood
difference, and is accepted from a threshold on that errs least, with both
verdicts weighted equally, on the addresses that rules decide.

Characters outside a set of 63 count as one, so the models have at most 64**3
entries whatever the number of addresses; that table is broadcast.  An
address's text never leaves its row but as numbered character triples.

Nulls and odd rows: an address that is null or lacks ``://`` has an empty host
and path, and no rule fits it; null scores 0, like an address on which both
models agree.  If rules accept or reject nothing, the rest is accepted.
Repeated rows each get their verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import ascii_lower, read_table, stored

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789-._~:/?#[]@!$&'()*+,;=%|\\^ "
SYMBOLS = 64
BACK_OFF = 4.0
BINS = 2_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#`` (A-Z lower-cased), and what follows up to ``?`` or ``#``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.coalesce(ascii_lower(F.regexp_extract(url, pattern, 1)), F.lit("")),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def _longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The fitting rule as a struct of rule and verdict, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits.append(F.when(((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def _codes(url: Column) -> Column:
    """The number of each character, 0 for one outside the alphabet."""
    return F.when(F.length(url) > 0, F.transform(
        F.split(ascii_lower(url), ""), lambda c: F.instr(F.lit(ALPHABET), c) % SYMBOLS))


def _triples(codes: str) -> Column:
    """For each character, its number with the two before it: (before * 64 + previous) * 64 + this.

    ``codes`` names a stored column: an expression would be worked out again for every character.
    """
    def triple(code: Column, i: Column) -> Column:
        earlier = [F.when(i >= n, F.get(codes, i - n)).otherwise(F.lit(0)) for n in (2, 1)]
        return (earlier[0] * SYMBOLS + earlier[1]) * SYMBOLS + code

    return F.transform(codes, triple)


def _log_ratios(triples: DataFrame) -> DataFrame:
    """For each character triple that occurs, the accepting minus the rejecting model's log-probability."""
    counts = triples.groupBy("triple").agg(
        F.count(F.when(F.col("verdict") == "allow", 1)).alias("allow"),
        F.count(F.when(F.col("verdict") == "block", 1)).alias("block"))
    counts = counts.withColumns({"context": F.col("triple").bitwiseAND(~(SYMBOLS - 1) & 0x7FFFFFFF),
                                 "pair": F.col("triple").bitwiseAND(SYMBOLS ** 2 - 1),
                                 "one": F.col("triple").bitwiseAND(SYMBOLS - 1)})
    counts = counts.withColumn("middle", F.col("pair") - F.col("one"))
    totals = counts.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()

    def log_probability(kind: str) -> Column:
        def held(*by: str) -> Column:
            return F.sum(kind).over(Window.partitionBy(*by))

        p = (held("one") + 1) / F.lit((totals[kind] or 0) + SYMBOLS)
        p = (held("pair") + BACK_OFF * p) / (held("middle") + BACK_OFF)
        return F.log((F.col(kind) + BACK_OFF * p) / (held("context") + BACK_OFF))

    return counts.select("triple", (log_probability("allow") - log_probability("block")).alias("log_ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score that separates the rules' verdicts with the least mean error; one number for each score bin is read."""
    binned = scored.where("rule is not null").groupBy(F.round(F.greatest(F.lit(-10.0), F.least(
        F.lit(10.0), F.col("score"))) * (BINS / 20)).cast("int").alias("bin")).agg(
        F.count(F.when(F.col("rule_verdict") == "allow", 1)).alias("allow"),
        F.count(F.when(F.col("rule_verdict") == "block", 1)).alias("block"))
    rows = sorted((r.bin, r.allow, r.block) for r in binned.collect())
    allowed, blocked = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not allowed or not blocked:
        return float("-inf")
    best, at = 1.0, rows[0][0] - 1
    wrong_allow, wrong_block = 0, blocked
    for k, (b, a, x) in enumerate(rows):
        wrong_allow, wrong_block = wrong_allow + a, wrong_block - x
        error = wrong_allow / allowed + wrong_block / blocked
        if error < best and k + 1 < len(rows):
            best, at = error, (b + rows[k + 1][0]) / 2
    return at * 20 / BINS


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Per row: page_id, host, path, rule (or null), verdict (allow or block) and the models' score."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), _codes(F.col("url")).alias("codes"))
    decided = stored(parsed.withColumn("fit", _longest_rule(F.col("host"), F.col("path"), rules)).select(
        F.monotonically_increasing_id().alias("row"), "page_id", "host", "path", "fit.rule",
        F.col("fit.verdict").alias("rule_verdict"), "codes"), "urls")
    triples = decided.select("row", F.col("rule_verdict").alias("verdict"), F.explode(_triples("codes")).alias("triple"))
    scores = triples.join(F.broadcast(stored(_log_ratios(triples), "log-ratios")), "triple") \
        .groupBy("row").agg(F.avg("log_ratio").alias("score"))
    scored = stored(decided.drop("codes").join(scores, "row", "left").withColumn(
        "score", F.coalesce("score", F.lit(0.0))), "scored-urls")
    by_model = F.when(F.col("score") >= _threshold(scored), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_model).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return judge_urls(read_table(spark, sf_dir, "pages"))
