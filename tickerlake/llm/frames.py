"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.session import stored

WHITE_SPACE = "\t\n\x0b\x0c\r "
BROADCAST_ROWS = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def wide_hash(*cols: Column | str) -> Column:
    """Two independently seeded 64-bit hashes as one 128-bit key."""
    return F.struct(F.xxhash64(F.lit(1), *cols).alias("a"), F.xxhash64(F.lit(2), *cols).alias("b"))


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df``, a stored table of narrow rows, for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def numbered(df: DataFrame, group: list[str], order: list[str], name: str, rows_per_cell: int = 50_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    Rows fall into cells by a hash of ``order``; a cell's first number is the
    count of the group's rows in earlier cells, and only a cell is sorted in
    one task.  ``df`` is read more than once and should be stored; rows alike in
    all of ``order`` should be interchangeable.
    """
    cells = max(1, -(-df.count() // rows_per_cell))
    celled = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    counts = celled.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy(*group, "_cell").orderBy(*order)) - 1
    return celled.withColumn("_within", within).join(starts, [*group, "_cell"]).withColumn(
        name, (F.col("_start") + F.col("_within")).cast("long")).drop("_cell", "_start", "_within")


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4_096) -> float:
    """The ``k``-th largest value of a finite column, found by counting ever narrower bins."""
    if k < 1:
        return float("inf")
    low, high = df.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / bins
        if low + width <= low:
            break
        inside = df.where(F.col(column).between(low, high)).select(
            F.col(column), F.least(F.lit(bins - 1), F.floor((F.col(column) - low) / width)).alias("bin"))
        counts = inside.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for r in sorted(counts.collect(), key=lambda r: -r.bin):
            if above + r.n >= k:
                low, high = r.low, r.high
                break
            above += r.n
    return low


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut key-sorted batches into one table for each key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *((values[1:] != values[:-1]).nonzero()[0] + 1).tolist(), len(values)]
        if held and held[0].column(key)[0].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(values):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def ordered_numbers(df: DataFrame, group: list[str], order: list[Column | str], name: str, size: str | None = None) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in ``order``, however large a group is.

    Rows are dealt out by ranges of ``group`` and ``order`` and sorted there; a
    range's first number is the count of the group's rows in earlier ranges.
    The group's number of rows goes to the column ``size``, if that is named.
    ``df`` is read more than once and written, so it should be stored and
    narrow; the columns of ``group`` hold no nulls.
    """
    placed = stored(df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                    .withColumn("_row", F.monotonically_increasing_id()), "ranges") \
        .withColumn("_range", F.shiftright("_row", 33))
    ranges = placed.groupBy(*group, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    of_group = Window.partitionBy(*group)
    before = of_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(ranges.select(*group, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_start"),
                                  F.sum("_n").over(of_group).alias("_size")), "range-starts")
    numbers = {name: F.col("_row") + F.col("_start")} | ({size: F.col("_size")} if size else {})
    return placed.join(if_small(starts), [*group, "_range"]).withColumns(numbers).select(*df.columns, *numbers)
