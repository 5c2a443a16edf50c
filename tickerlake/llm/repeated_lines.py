"""Drop lines that many documents repeat.

Lines are compared by key: white space (0x20, 0x09-0x0D) stripped at both ends,
A-Z in lower case.  A key of at least ``min_length`` characters found in at
least ``min_documents`` documents is common; its lines stay only in the
document with the largest ``doc_id`` that holds it.

Each document contributes a key's hash once, so a line that a third of all
documents share is counted by partial sums before the shuffle.  Documents get
back the hashes to drop and cut their lines in place, in order.

Nulls and odd rows: a null text is one empty line.  Rows that share a
``doc_id`` count as one document.  Rows with a null ``doc_id`` are left as they
are and count for nothing.  Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import WHITE_SPACE, ascii_lower, if_small, read_table, stored

MIN_LENGTH = 40
MIN_DOCUMENTS = 5


def _key_hash(line: Column, min_length: int) -> Column:
    """128-bit hash of a line's key, or null for a short key."""
    key = ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))
    return F.when(F.length(F.btrim(line, F.lit(WHITE_SPACE))) >= min_length,
                  F.struct(F.xxhash64(F.lit(1), key).alias("a"), F.xxhash64(F.lit(2), key).alias("b")))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def common_lines(documents: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, drop): for each document that loses lines, the key hashes it loses."""
    held = stored(documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.explode(F.array_distinct(F.filter(
            F.transform(_lines(F.col("text")), lambda x: _key_hash(x, min_length)), lambda h: h.isNotNull()))).alias("h"))
        .select("doc_id", "h.a", "h.b"), "line-hashes")
    common = held.groupBy("a", "b").agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("keeper")) \
        .where(F.col("n") >= min_documents).select("a", "b", "keeper")
    common = stored(common, "common-lines")
    return held.join(if_small(common), ["a", "b"]).where("doc_id != keeper").groupBy("doc_id") \
        .agg(F.collect_set(F.struct("a", "b")).alias("drop"))


def _with_lines_to_drop(documents: DataFrame, min_length: int, min_documents: int) -> tuple[DataFrame, Column]:
    """``documents`` with a further column, and the lines of ``text`` that stay by it."""
    name = "drop"
    while name in map(str.lower, documents.columns):
        name += "_"
    drop = stored(common_lines(documents, min_length, min_documents), "lines-to-drop").withColumnRenamed("drop", name)
    kept = F.when(F.col(name).isNull(), _lines(F.col("text"))).otherwise(F.filter(
        _lines(F.col("text")), lambda x: ~F.coalesce(F.array_contains(F.col(name), _key_hash(x, min_length)), F.lit(False))))
    # The list grows with the documents: one kind of join at every size keeps the cost in proportion.
    return documents.join(drop.hint("merge"), "doc_id", "left"), kept


def drop_common_lines(documents: DataFrame, min_length: int = MIN_LENGTH,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` without common lines; a text that loses none, or is null, stays as it is."""
    found, kept = _with_lines_to_drop(documents, min_length, min_documents)
    changed = F.size(kept) < F.size(_lines(F.col("text")))
    return found.withColumn("text", F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text"))).select(*documents.columns)


def line_deduplicated_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the number of its lines, of those dropped, and the hash of the remaining text."""
    found, kept = _with_lines_to_drop(read_table(spark, sf_dir, "documents").select("doc_id", "text"), MIN_LENGTH, MIN_DOCUMENTS)
    cut = found.select("doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"), kept.alias("kept"))
    return cut.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                      F.sha2(F.encode(F.array_join("kept", "\n"), "UTF-8"), 256).alias("kept_sha256"))
