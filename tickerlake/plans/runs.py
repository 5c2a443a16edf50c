"""Per-run tables and the publishing state they lead to.

A download run is validated as a whole (see :func:`run_status`); the bars of
runs that pass become a feature table and an indicator table keyed by
``(run_id, date)``, each run being its own series.

Publishing applies each passing run's write disposition to its symbol in
request order.  Instead of replaying the runs one by one, the final state is
derived in one pass with aggregates:

* a symbol's first passing run is always written (its table is empty then);
* a later ``WRITE_TRUNCATE`` run replaces everything, ``WRITE_APPEND`` adds,
  ``WRITE_EMPTY`` is rejected (the table is no longer empty);
* so the surviving runs are the last *reset* run (the last truncate, or the
  first run) plus every append after it.

Only per-symbol aggregates and joins are involved, so a symbol with millions
of runs is aggregated map-side rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.config import DEFAULT_CHUNK_SIZE, INDICATOR_OUTPUTS, WRITE_APPEND, WRITE_EMPTY, WRITE_TRUNCATE
from tickerlake.operators.bars import run_days
from tickerlake.operators.features import FEATURE_COLUMNS, add_features
from tickerlake.operators.indicators import add_indicators
from tickerlake.operators.quality import STATUS_OK, missing_required, run_status

FEATURE_TABLE_COLUMNS = ["run_id", "symbol", "date", "open", "high", "low", "close", "volume"] + FEATURE_COLUMNS
INDICATOR_TABLE_COLUMNS = ["run_id", "symbol", "date", "close", "low_14", "high_14",
                           "macd", "macds", "macdh", "rsi_14", "boll", "boll_ub", "boll_lb",
                           "close_30_sma", "close_60_sma", "cci_20", "stoch_k", "stoch_d",
                           "dx", "adx", "adxr", "wr_14", "ema_20"]


def passing_run_bars(fetch_runs: DataFrame, bars_raw: DataFrame) -> DataFrame:
    """The bars of the runs that pass validation, from one pass over the raw bars.

    A run's days are checked where its series is gathered for the window
    functions that follow, so nothing is shuffled for it.
    """
    run, valid = Window.partitionBy("run_id"), F.col("date").isNotNull()
    days = run_days(bars_raw, keep_received_at=False).withColumn(
        "_fails", F.max(~valid | F.col("close").isNull()).over(run))
    complete = fetch_runs.where(F.size(missing_required(F.col("header"))) == 0).select("run_id")
    return days.where(~F.col("_fails")).drop("_fails").join(complete, "run_id", "left_semi")


def run_feature_table(bars: DataFrame) -> DataFrame:
    """Feature rows per run: each run is its own series ordered by date."""
    return add_features(bars, ["run_id"]).select(*FEATURE_TABLE_COLUMNS)


def _with_request(bars: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Add what each bar's run requested, a bit for each known name, or NULL for all: the windows' sorts carry it along."""
    names = F.col("indicators")
    bits = sum((F.when(F.array_contains(names, n), 1 << i).otherwise(0) for i, n in enumerate(INDICATOR_OUTPUTS)), F.lit(0))
    requests = fetch_runs.select("run_id", F.when(names.isNotNull(), bits).alias("_requested"))
    return bars.join(requests, "run_id", "left")


def _only_requested(rows: DataFrame) -> DataFrame:
    wanted = F.col("_requested")
    return rows.withColumns({col: F.when(wanted.isNull() | (wanted.bitwiseAND(1 << i) != 0), F.col(col))
                             for i, cols in enumerate(INDICATOR_OUTPUTS.values()) for col in cols}).drop("_requested")


def run_indicator_table(bars: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Indicator rows per run; columns of names the run did not request are NULL."""
    full = add_indicators(_with_request(bars, fetch_runs), ["run_id"])
    return _only_requested(full).select(*INDICATOR_TABLE_COLUMNS)


def run_tables(bars: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Features and requested indicators of every run's bars, in one set of window passes.

    Both published tables are projections of this frame, so a caller that
    writes both computes the series work once.
    """
    full = add_features(add_indicators(_with_request(bars, fetch_runs), ["run_id"], layout=False), ["run_id"])
    return _only_requested(full)


def publish_plan(status: DataFrame) -> DataFrame:
    """Per passing run: whether its write takes place and whether its rows survive.

    Columns: run_id, symbol, disposition, chunk_size, published, survives.
    """
    ok = status.where(F.col("status") == STATUS_OK).select(
        "run_id", "symbol",
        F.coalesce(F.col("write_disposition"), F.lit(WRITE_TRUNCATE)).alias("disposition"),
        "chunk_size",
        F.struct("requested_at", "run_id").alias("_k"),
    )
    per_symbol = ok.groupBy("symbol").agg(
        F.min("_k").alias("_first"),
        F.max(F.when(F.col("disposition") == WRITE_TRUNCATE, F.col("_k"))).alias("_last_truncate"),
    )
    plan = ok.join(per_symbol, "symbol")
    reset = F.coalesce(F.col("_last_truncate"), F.col("_first"))
    first = F.col("_k") == F.col("_first")
    published = first | (F.col("disposition") != WRITE_EMPTY)
    survives = (F.col("_k") == reset) | ((F.col("_k") > reset) & (F.col("disposition") == WRITE_APPEND))
    return plan.select("run_id", "symbol", "disposition", "chunk_size",
                       published.alias("published"), survives.alias("survives"))


def file_rows(chunk_size: Column) -> Column:
    """Rows per file that keep to a chunk size: the default or, for a smaller one, the power of two below it.

    So only a few sizes occur, whatever the runs ask for.
    """
    n = F.greatest(F.coalesce(chunk_size, F.lit(DEFAULT_CHUNK_SIZE)), F.lit(1))
    return F.when(n >= DEFAULT_CHUNK_SIZE, F.lit(DEFAULT_CHUNK_SIZE)).otherwise(
        F.pow(F.lit(2), F.length(F.bin(n)) - 1)).cast("int")


def published_file_rows(plan: DataFrame) -> DataFrame:
    """(symbol, file_rows): rows per file that keep to the chunk size of each run whose rows the symbol publishes."""
    return plan.where("survives").groupBy("symbol").agg(F.min(file_rows(F.col("chunk_size"))).alias("file_rows"))


def published_rows(table: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of a per-run table that remain published after every run applied."""
    keep = plan.where("survives").select("run_id")
    return table.join(keep, "run_id", "left_semi")


def run_report(status: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per request: run_id, symbol, status, n_bars, published."""
    pub = plan.select("run_id", "published")
    return status.join(pub, "run_id", "left").select(
        "run_id", "symbol", "status", "n_bars",
        F.coalesce(F.col("published"), F.lit(False)).alias("published"))


def snapshot_runs(status: DataFrame) -> DataFrame:
    """Runs whose bars are snapshotted: they have bars and the required columns."""
    return status.where(F.col("status").isin("ok", "bad_date", "missing_close")).select(
        "run_id", "symbol", "requested_at", "chunk_size")


def latest_snapshot_runs(status: DataFrame) -> DataFrame:
    """Per symbol, the snapshotted run whose snapshot remains (the latest request), and the rows per file it allows."""
    snaps = snapshot_runs(status)
    latest = snaps.groupBy("symbol").agg(F.max(F.struct("requested_at", "run_id", "chunk_size")).alias("_k"))
    return latest.select("symbol", F.col("_k.run_id").alias("run_id"), file_rows(F.col("_k.chunk_size")).alias("file_rows"))
