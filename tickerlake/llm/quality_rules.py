"""Judge documents by fixed limits on length, symbols, stop words and repeated words and lines.

``RULES`` is the table of limits.  It is compiled into one projection: a text's
words and lines are split once, counted with built-in functions, and every limit
becomes a comparison of two of the counts.  Nothing is shuffled or sent to Python.

Words are runs of characters other than white space (0x20, 0x09-0x0D), lines are
split at line feeds.  Stop words of four languages count together, so a text
needs no language label.

Nulls and odd rows: a null text has no words and fails for its length, as do
texts of white space alone.  A null ``doc_id`` and repeated rows are judged like
any other row.  Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import WHITE_SPACE, read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as by be are this at from or an not have "
    "der die und den von zu das mit sich des auf für ist im dem eine nicht ein als auch es "
    "de la le et les du une que pour est dans qui au par sur pas avec il "
    "el y los se las del un por con no una su para al lo como más").split()

#: Common English insults.
INSULTS = (
    "idiot idiots idiotic moron morons moronic imbecile stupid dumb loser losers scum scumbag trash garbage "
    "pathetic disgusting worthless clown clowns jerk creep pig filth vermin bastard bitch asshole").split()


#: Up to so many repeated windows of a text are looked up one by one.
LOOKED_UP = 32


class Rule(NamedTuple):
    """``count`` must be from ``least`` to ``most``; these are per cent of the count ``of``, if there is one."""

    name: str
    count: str
    of: str | None
    least: int | None
    most: int | None


#: Rules that hold for any text.
BASE_RULES = [
    Rule("length", "n_words", None, 50, None),
    Rule("repeated words", "n_repeat_words", "n_words", None, 50),
]
RULES = [
    Rule("word length", "word_chars", "n_words", 200, 1200),
    Rule("symbols", "n_symbols", "n_words", None, 10),
    Rule("stop words", "n_stop_words", "n_words", 5, None),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 40),
    Rule("insults", "n_insults", "n_words", None, 0),
]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _size(array: Column) -> Column:
    return F.size(array).cast("long")


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that occurs more than once.

    Each repeated window adds the words that the one before it did not cover.
    The windows' places are looked up by hash if few hashes repeat; else windows
    are sorted with their places, so that the time stays in proportion to the text.
    """
    zero = F.lit(0).cast("long")
    # The last two windows are shorter and equal no other.
    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def twice(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda h, k: h == F.get(ordered, k - 1)))

    def looked_up(hashes: Column, repeated: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: F.array_contains(repeated, F.get(hashes, i)))

    def by_sorting(hashes: Column) -> Column:
        same = lambda ordered, x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return _let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), lambda ordered: F.sort_array(
            F.transform(F.filter(ordered, lambda x, k: same(ordered, x, k - 1) | same(ordered, x, k + 1)), lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(-3).alias("last"), zero.alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])

    def counted(hashes: Column, repeated: Column) -> Column:
        starts = F.when(F.size(repeated) <= LOOKED_UP, looked_up(hashes, repeated)).otherwise(by_sorting(hashes))
        return F.when(F.size(repeated) == 0, zero).otherwise(covered(starts))

    return _let(windows, lambda hashes: _let(_let(F.sort_array(hashes), twice), lambda repeated: counted(hashes, repeated)))


def counts(text: Column) -> Column:
    """All counts that rules compare, as one struct."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    symbols = F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))
    insults = F.regexp_count(F.lower(text), F.lit(f"\\b(?:{'|'.join(INSULTS)})\\b"))
    return _let(words, lambda w: _let(lines, lambda x: F.struct(
        _size(w).alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"), (_size(x) - _size(F.array_distinct(x))).alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"), _size(x).alias("n_lines"),
        _size(F.filter(w, lambda x: x.isin(STOP_WORDS))).alias("n_stop_words"), insults.cast("long").alias("n_insults"))))


def breaks(counted: Column, rule: Rule) -> Column:
    """Whether a text with these counts breaks ``rule``."""
    count, of = (counted[rule.count], F.lit(1)) if rule.of is None else (100 * counted[rule.count], counted[rule.of])
    return (count < rule.least * of if rule.least is not None else F.lit(False)) | (
        count > rule.most * of if rule.most is not None else F.lit(False))


def judged(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Per row: doc_id, the counts, base_failed, kept, and the names of the rules it breaks."""
    counted = documents.select("doc_id", counts(F.col("text")).alias("c"))
    broken = lambda rules: reduce(Column.__or__, [breaks(F.col("c"), r) for r in rules], F.lit(False))
    names = F.array_compact(F.array(*[F.when(breaks(F.col("c"), r), r.name) for r in BASE_RULES + rules]))
    return counted.select("doc_id", "c.*", broken(BASE_RULES).alias("base_failed"),
                          (~broken(BASE_RULES + rules)).alias("kept"), names.alias("broken_rules"))


def drop_low_quality(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``documents`` without the texts that break a rule."""
    broken = _let(counts(F.col("text")), lambda c: reduce(Column.__or__, [breaks(c, r) for r in BASE_RULES + rules]))
    return documents.where(~broken)


def document_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judged(read_table(spark, sf_dir, "documents"))
