"""Validation of download runs and their bars: guards and defect reports.

Each check is a set-based query over the runs or bars tables, so validating a
million runs costs the same few aggregates as validating one.  The checks
mirror the branches of a single-ticker download job: no data, required columns
missing from the header, unparsable days, missing closes, and indicator inputs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tickerlake.config import DEFAULT_INDICATORS, INDICATOR_INPUT_COLUMNS, REQUIRED_RAW_COLUMNS
from tickerlake.functions.columns import is_missing, local_trading_day
from tickerlake.operators.features import by_series
from tickerlake.session import shared_dir

log = logging.getLogger(__name__)

STATUS_NO_DATA = "no_data"
STATUS_MISSING_COLUMNS = "missing_columns"
STATUS_BAD_DATE = "bad_date"
STATUS_MISSING_CLOSE = "missing_close"
STATUS_OK = "ok"


def _array_literal(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def missing_required(header: Column) -> Column:
    """Required raw names absent from ``header`` (exact spelling), in check order."""
    return F.filter(_array_literal(REQUIRED_RAW_COLUMNS), lambda name: ~F.array_contains(header, name))


def required_columns_check(fetch_runs: DataFrame) -> DataFrame:
    """Per run that returned a header: which required raw columns it lacks."""
    missing = missing_required(F.col("header"))
    return (
        fetch_runs.where(F.size("header") > 0)
        .select("run_id", "symbol", missing.alias("missing"))
        .withColumns({"first_missing": F.get(F.col("missing"), 0), "passes": F.size("missing") == 0})
    )


def empty_input_guard(fetch_runs: DataFrame, bars_raw: DataFrame) -> DataFrame:
    """Requests with no delivered bar row at all, whatever their header says."""
    delivered = bars_raw.select("run_id")
    return fetch_runs.join(delivered, "run_id", "left_anti").select(
        "run_id", "symbol", "start_date", "end_date", "requested_at")


def indicator_input_guard(fetch_runs: DataFrame) -> DataFrame:
    """Per run with a header: which of close, low, high its renamed columns lack."""
    renamed = F.transform(
        "header",
        lambda h: F.when(h == "Close", "close").when(h == "Low", "low").when(h == "High", "high").otherwise(h),
    )
    missing = F.array_sort(F.filter(_array_literal(sorted(INDICATOR_INPUT_COLUMNS)),
                                    lambda c: ~F.array_contains(renamed, c)))
    return (
        fetch_runs.where(F.size("header") > 0)
        .select("run_id", missing.alias("missing"))
        .withColumn("computed", F.size("missing") == 0)
    )


def unknown_indicator_report(fetch_runs: DataFrame) -> DataFrame:
    """Requested indicator names that are not exactly one of the known eleven."""
    exploded = fetch_runs.select("run_id", F.posexplode("indicators").alias("position", "name"))
    unknown = exploded.where(~F.col("name").isin(DEFAULT_INDICATORS) | F.col("name").isNull())
    return unknown.groupBy("run_id", "name").agg(F.min("position").cast("int").alias("position"))


def missing_close_gate(current: DataFrame) -> DataFrame:
    """Symbols whose current bars have a missing close (NaN already NULL)."""
    miss = is_missing("close")
    return (
        current.groupBy("symbol")
        .agg(
            F.count_if(miss).alias("n_missing"),
            F.count(F.lit(1)).alias("n_bars"),
            F.min(F.when(miss, F.col("date"))).alias("first_missing"),
        )
        .where(F.col("n_missing") > 0)
    )


_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def bar_quality_report(bars_raw: DataFrame) -> DataFrame:
    """Per run: defect counts over its raw rows before any cleaning.

    Identical rows are first collapsed with their multiplicity; every count is
    then a weighted sum.  All rows of a run's day meet in one of a number of
    tasks that grows with the table: few rows are identical, so a task that
    collapsed its part of the files would hold nearly all of it.
    """
    day = F.col("_day")
    by_day = by_series(bars_raw.withColumn("_day", local_trading_day("bar_date")), ["run_id", "_day"], bars_raw.count())
    distinct_rows = by_day.groupBy(*by_day.columns).agg(F.count(F.lit(1)).alias("_m"))
    m = F.col("_m")
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    per_run = distinct_rows.groupBy("run_id").agg(
        F.sum(m).alias("n_rows"),
        F.sum(m - 1).alias("n_copies"),
        F.sum(F.when(day.isNull(), m).otherwise(0)).alias("n_bad_date"),
        F.sum(F.when(close.isNull(), m).otherwise(0)).alias("n_null_close"),
        F.sum(F.when(F.isnan(close), m).otherwise(0)).alias("n_nan_close"),
        F.sum(F.when(close == 0, m).otherwise(0)).alias("n_zero_close"),
        F.sum(F.when(F.col("volume").isNull(), m).otherwise(0)).alias("n_null_volume"),
        F.sum(F.when(~is_missing(high) & ~is_missing(low) & (high < low), m).otherwise(0))
        .alias("n_high_below_low"),
    )
    values = distinct_rows.select("run_id", day.alias("date"), *_VALUE_COLUMNS).where(F.col("date").isNotNull())
    versions = values.distinct().groupBy("run_id", "date").agg(F.count(F.lit(1)).alias("_v"))
    conflicts = versions.where(F.col("_v") > 1).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_conflicts"))
    out = per_run.join(conflicts, "run_id", "left").fillna(0, ["n_conflicts"])
    return out.select("run_id", "n_rows", "n_copies", F.col("n_conflicts").cast("long"), "n_bad_date",
                      "n_null_close", "n_nan_close", "n_zero_close", "n_null_volume", "n_high_below_low")


def day_states(bars_raw: DataFrame) -> DataFrame:
    """Per (run_id, date): whether the kept copy of the day misses its close.

    Copies of a day count once, keeping the copy with the larger volume and,
    among equal volumes, one with a close, as the run's bars do; rows without a
    valid day share the key ``(run_id, NULL)``.
    """
    day = local_trading_day("bar_date")
    per_day = bars_raw.withColumn("date", day).groupBy("run_id", "date").agg(
        F.max(F.struct(F.col("volume"), (~is_missing("close")).alias("closed"))).alias("_w"))
    return per_day.select("run_id", "date", (~F.col("_w.closed")).alias("miss"))


def stats_from_days(days: DataFrame) -> DataFrame:
    """Per run: distinct valid days, whether a day is invalid, whether a close is missing."""
    return days.groupBy("run_id").agg(
        F.count("date").alias("n_bars"),
        F.max(F.col("date").isNull()).alias("has_bad_date"),
        F.max(F.col("date").isNotNull() & F.col("miss")).alias("has_missing_close"),
    )


def run_bar_stats(bars_raw: DataFrame) -> DataFrame:
    return stats_from_days(day_states(bars_raw))


def status_from_stats(fetch_runs: DataFrame, stats: DataFrame) -> DataFrame:
    """Status of every request, checked in order: no data, missing columns,
    bad date, missing close, ok; plus its count of distinct valid days."""
    runs = fetch_runs.join(stats, "run_id", "left")
    status = (
        F.when(F.col("n_bars").isNull(), F.lit(STATUS_NO_DATA))
        .when(F.size(missing_required(F.col("header"))) > 0, F.lit(STATUS_MISSING_COLUMNS))
        .when(F.col("has_bad_date"), F.lit(STATUS_BAD_DATE))
        .when(F.col("has_missing_close"), F.lit(STATUS_MISSING_CLOSE))
        .otherwise(F.lit(STATUS_OK))
    )
    return runs.select(
        "run_id", "symbol", status.alias("status"),
        F.coalesce(F.col("n_bars"), F.lit(0)).cast("long").alias("n_bars"),
        "requested_at", "write_disposition", "chunk_size", "indicators", "header",
    )


def run_status(fetch_runs: DataFrame, bars_raw: DataFrame) -> DataFrame:
    return status_from_stats(fetch_runs, run_bar_stats(bars_raw))


def published_table_audit(published: DataFrame, current: DataFrame) -> DataFrame:
    """Per symbol with current bars: how its published rows differ from them.

    Both tables are matched by day, published rows of one day together, so the
    comparison holds for repeated days and is spread over many keys for a symbol
    with many rows.  A NULL close or volume equals NULL and nothing else.
    """
    key = ["symbol", "date"]
    copies = published.groupBy(*key, "close", "volume").agg(F.count(F.lit(1)).alias("n"))
    bars = current.select(*key, F.col("close").alias("_close"), F.col("volume").alias("_volume"), F.lit(True).alias("_has"))
    same = F.col("close").eqNullSafe(F.col("_close")) & F.col("volume").eqNullSafe(F.col("_volume"))
    days = bars.join(copies, key, "full").groupBy(*key).agg(
        F.max("_has").alias("has"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("_has") & ~same, F.col("n"))), F.lit(0)).alias("outdated"))
    has, n = F.coalesce("has", F.lit(False)), F.col("n")
    out = days.groupBy("symbol").agg(
        F.count_if(has).alias("n_current"), F.sum(n).alias("n_published"), F.count_if(has & (n == 0)).alias("n_missing"),
        F.sum(F.greatest(n - 1, F.lit(0))).alias("n_repeated"), F.sum("outdated").alias("n_outdated"))
    return out.where("n_current > 0").withColumn("in_sync", F.expr("n_missing + n_repeated + n_outdated = 0"))


def late_bar_report(rows: DataFrame) -> DataFrame:
    """Per run: valid rows, rows that arrived after a newer day of their symbol, and by how much.

    A row is late when a row of the same symbol with a later date arrived
    strictly earlier.  Arrivals are first reduced to one row per (symbol,
    arrival time) with the latest date delivered then.  The latest date seen
    before each arrival is a running maximum, computed in two levels so that a
    symbol fetched again and again is not scanned in one task: a maximum over
    the symbol's earlier arrival days, and a running maximum inside each day.
    ``rows`` needs run_id, symbol, date and received_at, one row per distinct
    delivered row.
    """
    arrivals = rows.groupBy("symbol", "received_at").agg(F.max("date").alias("_md"))
    arrivals = arrivals.withColumn("_day", F.to_date("received_at"))
    days = arrivals.groupBy("symbol", "_day").agg(F.max("_md").alias("_dmd"))
    earlier_days = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("symbol", "_day", F.max("_dmd").over(earlier_days).alias("_before"))
    earlier_same_day = (Window.partitionBy("symbol", "_day").orderBy("received_at")
                        .rowsBetween(Window.unboundedPreceding, -1))
    arrivals = arrivals.withColumn("_inside", F.max("_md").over(earlier_same_day)).join(days, ["symbol", "_day"])
    arrivals = arrivals.select("symbol", "received_at", F.greatest("_before", "_inside").alias("_seen"))
    marked = rows.join(arrivals, ["symbol", "received_at"], "left")
    late = F.col("_seen") > F.col("date")
    return marked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.max(F.when(late, F.datediff("_seen", "date"))), F.lit(0)).cast("long")
        .alias("max_lateness_days"),
    )


def log_rows(df: DataFrame, level: int, template: str, columns: list[str]) -> None:
    """Log one line per row of a report, in the log of the executor that holds the row."""
    name = log.name

    def write(rows: Iterator[Row]) -> None:
        executor_log = logging.getLogger(name)
        for row in rows:
            executor_log.log(level, template, *row)

    df.select(*columns).foreachPartition(write)


def logged_report(report: DataFrame, failing: Column, level: int, template: str, columns: list[str]) -> DataFrame:
    """Compute a report once, log its failing rows, and return it as stored."""
    shared_dir(report.sparkSession)
    report = report.checkpoint(eager=True)
    log_rows(report.where(failing), level, template, columns)
    return report
