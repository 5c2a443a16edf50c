"""Find benchmark questions in documents, also with other numbers, names or units filled in.

Text is put into a canonical form in which numbers, capitalised names inside a
sentence, and units after numbers are typed placeholders, and punctuation and
case are gone.  Names show only by their capitals, so every text also has a second
form, in which names are plain words; copies in another letter case agree in it.
Windows of eight such words from the benchmark are hash-joined with those of all
documents.

A document that holds at least a third of an item's windows is looked at again,
now with the values behind the placeholders.  A re-parameterised question
replaces equal values by equal values: within an item, each original value has
to stand for one value of the document in at least four fifths of its places.
A document may hold the question several times with different values; it is
enough if one occurrence with a third of the windows is consistent.  Otherwise
the likeness is one of form, and the pair is dropped.

A window of fewer than four plain words says nothing and is not searched.  An
item without any other window, as it is short or made of numbers, is found where
a document holds its whole sequence of words, numbers and signs.  Nulls and blank texts contain nothing; repeated rows are found together
under their ``doc_id``, and rows with a null ``doc_id`` are never reported and
always kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import if_small, read_table, stored

WINDOW = 8
PLAIN_WORDS = 4
COVERAGE = 1 / 3
CONSISTENCY = 0.8
EXACT_WORD = r"\p{N}+(?:[.,:/]\p{N}+)*|[\p{L}\p{M}\p{N}]+|[-+*/^%=<>\u00d7\u00f7\u2212]"
NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"
UNITS = ("percent|dollars|euros|cents|pounds|km|m|cm|mm|miles|feet|inches|kg|g|mg|grams|tons|liters|litres|ml|seconds|"
         "minutes|hours|days|weeks|months|years|degrees|km/h|mph")


def _words_with_values(text: Column) -> Column:
    """The text's words in canonical order; a placeholder's mark stands before its value."""
    t = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;] )\p{Lu}[\p{Ll}]+", NAME + "$0")
    t = F.regexp_replace(t, r"\p{N}+(?:[.,:/]\p{N}+)*", NUMBER + "$0")
    t = F.regexp_replace(t, rf"({NUMBER}\S*\s){NAME}?((?i:{UNITS}))\b", "$1" + UNIT + "$2")
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(t, rf"[^\p{{L}}\p{{N}}\s{NUMBER}{NAME}{UNIT}]+", ""), r"\s+", " ")))


def _split(text: Column) -> Column:
    return F.split(text, " ")


def _template(text: Column) -> Column:
    return F.regexp_replace(text, rf"\S*([{NUMBER}{NAME}{UNIT}])\S*", "$1")


def _forms(text: Column) -> Column:
    """The text with names marked, and with names as plain words."""
    return F.array(text, F.replace(text, F.lit(NAME), F.lit("")))


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(hashes: Column, length: int = WINDOW) -> Column:
    """Hashes of all windows of an array of word hashes, in order."""
    return F.when(F.size(hashes) >= length, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - length),
        lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(length)])))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, form, at, window, windows): an item's telling windows, their places and their number of distinct ones."""
    words = benchmark.where("item_id is not null").select("item_id", _words_with_values(F.col("text")).alias("t")).select(
        "item_id", F.posexplode(_forms(F.col("t"))).alias("form", "t")).select(
        "item_id", "form", _split(_template(F.col("t"))).alias("w")).select("*", _hashed(F.col("w")).alias("h"))
    placed = words.select("item_id", "form", "w", F.posexplode(_windows(F.col("h"))).alias("at", "window"))
    plain = F.size(F.filter(F.slice("w", F.col("at") + 1, WINDOW), lambda x: ~x.isin(NUMBER, NAME, UNIT)))
    placed = placed.where(plain >= PLAIN_WORDS).select("item_id", "form", "at", "window")
    return placed.join(placed.groupBy("item_id", "form").agg(F.countDistinct("window").alias("windows")), ["item_id", "form"])


def contaminated_pairs(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage, consistency) for each benchmark item found in a document."""
    docs = documents.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    items = stored(_item_windows(benchmark), "benchmark-windows")
    searched = stored(items.select("window").distinct(), "searched-windows")
    forms = docs.select("doc_id", _words_with_values(F.col("text")).alias("t")).select(
        "doc_id", F.explode(F.array_distinct(_forms(F.col("t")))).alias("t"))
    hashed = forms.select("doc_id", _split(_template(F.col("t"))).alias("w")).select("doc_id", _hashed(F.col("w")).alias("h"))
    met = hashed.select("doc_id", F.explode(_windows(F.col("h"))).alias("window")).join(if_small(searched), "window").distinct()
    covered = met.join(if_small(items.select("item_id", "form", "window", "windows").distinct()), "window") \
        .groupBy("doc_id", "item_id", "form", "windows").agg(F.count(F.lit(1)).alias("met")) \
        .select("doc_id", "item_id", "form", (F.col("met") / F.col("windows")).alias("coverage")).where(F.col("coverage") >= COVERAGE)
    covered = stored(covered, "covered-items")
    judged = covered.join(_consistency(docs, benchmark, items, covered), ["doc_id", "item_id", "form"], "left").withColumn(
        "consistency", F.coalesce("consistency", F.lit(1.0))).where(F.col("consistency") >= CONSISTENCY)
    found = judged.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "consistency")).alias("best")).select(
        "doc_id", "item_id", "best.coverage", "best.consistency")
    whole = benchmark.where("item_id is not null").join(items.select("item_id").distinct(), "item_id", "left_anti") \
        .select("item_id", _exact_words(F.col("text")).alias("w")).where("size(w) > 0")
    whole = stored(whole.select("item_id", "w", F.least(F.size("w"), F.lit(WINDOW)).alias("length")), "whole-items")
    lengths = sorted(r.length for r in whole.select("length").distinct().collect())
    return found.unionByName(_whole_items(docs, whole, lengths)) if lengths else found


def _exact_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(EXACT_WORD), F.lit(0))


def _whole_items(docs: DataFrame, whole: DataFrame, lengths: list[int]) -> DataFrame:
    """Pairs of a document and an item whose whole word sequence it holds.

    The first words of the items, at most ``WINDOW``, are hash-joined with the
    documents' windows of the same length; then the sequences are compared.
    """
    starts = whole.select("item_id", "length", F.xxhash64(*[
        F.when(F.col("length") > i, F.xxhash64(F.get("w", F.lit(i)))) for i in range(WINDOW)]).alias("window"))
    hashed = docs.select("doc_id", _exact_words(F.col("text")).alias("w")).select("doc_id", _hashed(F.col("w")).alias("h"))
    by_length = F.array(*[F.struct(F.lit(n).alias("length"), F.array_distinct(_windows(F.col("h"), n)).alias("windows")) for n in lengths])
    met = hashed.select("doc_id", F.explode(by_length).alias("s")).select(
        "doc_id", "s.length", F.explode("s.windows").alias("window"))
    met = stored(met.join(if_small(starts), ["length", "window"]).select("doc_id", "item_id").distinct(), "met-starts")
    sequence = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    asked = whole.select("item_id", sequence(F.col("w")).alias("asked"))
    return docs.join(if_small(met), "doc_id").join(asked, "item_id") \
        .where(F.contains(sequence(_exact_words(F.col("text"))), F.col("asked"))) \
        .select("doc_id", "item_id", F.lit(1.0).alias("coverage"), F.lit(1.0).alias("consistency")).distinct()


def _consistency(docs: DataFrame, benchmark: DataFrame, items: DataFrame, covered: DataFrame) -> DataFrame:
    """For each covered pair with placeholders, the share of places where a value stands for its usual counterpart.

    It is taken over the whole document and for each occurrence, a shift between
    the places in the document and in the item; the highest share counts.
    """
    held = docs.join(if_small(covered.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", F.xxhash64("text").alias("copy"), _words_with_values(F.col("text")).alias("t")).select(
        "doc_id", "copy", F.posexplode(_forms(F.col("t"))).alias("form", "t")).select(
        "doc_id", "copy", "form", _split(F.col("t")).alias("values"), _split(_template(F.col("t"))).alias("w"))
    held = held.select("doc_id", "copy", "form", "values", _hashed(F.col("w")).alias("h")).select(
        "doc_id", "copy", "form", "values", F.posexplode(_windows(F.col("h"))).alias("doc_at", "window"))
    held = held.select("doc_id", "copy", "form", "doc_at", "window", F.slice("values", F.col("doc_at") + 1, WINDOW).alias("doc_values"))
    asked = benchmark.where("item_id is not null").select("item_id", _words_with_values(F.col("text")).alias("t")) \
        .select("item_id", F.posexplode(_forms(F.col("t"))).alias("form", "t")).select("item_id", "form", _split(F.col("t")).alias("v")) \
        .join(items, ["item_id", "form"]).select("item_id", "form", "at", "window", "windows", F.slice("v", F.col("at") + 1, WINDOW).alias("item_values"))
    pairs = held.join(if_small(stored(asked, "benchmark-values")), ["form", "window"]).join(
        if_small(covered.select("doc_id", "item_id", "form")), ["doc_id", "item_id", "form"])
    pairs = pairs.withColumn("shift", F.col("doc_at") - F.col("at"))
    whole, occurrence = ["doc_id", "item_id", "form"], ["doc_id", "item_id", "form", "copy", "shift"]
    slots = pairs.select(*occurrence, "at", F.posexplode(F.arrays_zip("item_values", "doc_values"))) \
        .select(*occurrence, (F.col("at") + F.col("pos")).alias("at"),
                F.col("col.item_values").alias("asked"), F.col("col.doc_values").alias("found")) \
        .where(F.col("asked").rlike(f"[{NUMBER}{NAME}{UNIT}]")).distinct()
    counts = stored(slots.groupBy(*occurrence, "asked", "found").agg(F.count(F.lit(1)).alias("n")), "counterparts")
    large = pairs.groupBy(*occurrence, "windows").agg(F.countDistinct("window").alias("met")) \
        .where(F.col("met") >= COVERAGE * F.col("windows")).select(*occurrence)
    single = _usual_share(counts, occurrence).join(large, occurrence, "left_semi")
    return _usual_share(counts, whole).unionByName(single.select(*whole, "consistency")).groupBy(*whole).agg(
        F.max("consistency").alias("consistency"))


def _usual_share(counts: DataFrame, keys: list[str]) -> DataFrame:
    """For each group, the share of places where a value has its most frequent counterpart."""
    usual = counts.groupBy(*keys, "asked", "found").agg(F.sum("n").alias("n")).groupBy(*keys, "asked").agg(
        F.max("n").alias("usual"), F.sum("n").alias("places"))
    return usual.groupBy(*keys).agg((F.sum("usual") / F.sum("places")).alias("consistency"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    found = stored(contaminated_pairs(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return documents.join(if_small(found), "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated_pairs(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
