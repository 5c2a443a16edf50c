"""Where values stand within a group, however many rows the group has.

Equal values are counted first, then the counts are laid out in value ranges:
a range starts after all rows of the lower ranges, and only the distinct values
of one range are sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_UNIT = 5_000


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition on ``keys`` that matches NULL with NULL; ``right`` names them with a leading underscore."""
    return reduce(Column.__and__, [left[k].eqNullSafe(right[f"_{k}"]) for k in keys])


def value_positions(df: DataFrame, group: list[str], value: str, place: Column | None = None, weight: str | None = None) -> DataFrame:
    """Per group and distinct non-NULL ``value``: its rows ``n``, the rows ``below`` it and the group's ``total``.

    Ranges are even between -1 and 1, where daily returns lie; what lies beyond shares the outermost two.
    Other values come with their ``place`` there, which must not fall as they rise.  A row counts as often as
    its ``weight`` says, if there is one.
    """
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(value) if place is None else place))
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.sum(F.lit(1) if weight is None else weight).alias("n")).withColumn(
        "range", F.floor(within * RANGES_PER_UNIT).cast("int"))
    lower = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy(*group, "range").agg(F.sum("n").alias("_n")).select(
        *[F.col(k).alias(f"_{k}") for k in [*group, "range"]],
        F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("total"))
    smaller = Window.partitionBy(*group, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("_inside", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
    return placed.join(starts, same_keys(placed, starts, [*group, "range"])).select(
        *group, value, "n", (F.col("_start") + F.col("_inside")).alias("below"), "total")


def exact_median(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group with a non-NULL ``value``: the ``median``, the mean of the middle two for an even count."""
    def at(index: Column) -> Column:
        return F.max(F.when((F.col("below") <= index) & (index < F.col("below") + F.col("n")), F.col(value)))

    total = F.col("total")
    return value_positions(df, group, value).groupBy(*group).agg(
        ((at(F.floor((total - 1) / 2)) + at(F.floor(total / 2))) / 2).alias("median"))
