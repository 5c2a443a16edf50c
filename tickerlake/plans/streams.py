"""Streaming jobs over a folder of input tables.

Each job reads ``bars_raw`` as a file stream (``files_per_batch`` files in each
micro-batch), runs to the end of the available input
(``availableNow``), and returns the stored table it maintained.  The
checkpoint and tables live in a fresh folder under the session's shared
checkpoint folder; starting a job again with the same folder resumes from its
checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.features import by_series
from tickerlake.operators.quality import late_bar_report as late_report
from tickerlake.operators.quality import stats_from_days, status_from_stats
from tickerlake.plans.jobs import merge_into_current_table
from tickerlake.session import new_work_path, shared_dir
from tickerlake.sinks.writers import has_data, path_exists, read_partitioned
from tickerlake.sources import tables
from tickerlake.streaming import bars as SB


def _run(stream: DataFrame, checkpoint: str, handle) -> None:
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()


def maintain_current_bars(spark: SparkSession, bars_path: str, fetch_runs: DataFrame, out_dir: str,
                          files_per_batch: int = SB.FILES_PER_BATCH, with_features: bool = False) -> None:
    """Keep ``out_dir/current_bars`` (and optionally ``out_dir/feature_data``) current."""
    shared_dir(spark)
    current_path = os.path.join(out_dir, "current_bars")
    feature_path = os.path.join(out_dir, "feature_data")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into_current_table(spark, batch, fetch_runs, current_path)
        if with_features:
            touched = batch.select("symbol").distinct().checkpoint(eager=True)
            SB.refresh_features(spark, current_path, feature_path, touched)

    _run(SB.read_bar_stream(spark, bars_path, files_per_batch), os.path.join(out_dir, "_checkpoints", "current"), handle)


def stream_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_path(spark, "stream_current_bars")
    maintain_current_bars(spark, tables.table_path(data_dir, "bars_raw"), tables.fetch_runs(spark, data_dir),
                          out_dir)
    return read_partitioned(spark, os.path.join(out_dir, "current_bars")).select(
        "symbol", "date", "run_id", "open", "high", "low", "close", "volume")


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_path(spark, "stream_feature_table")
    maintain_current_bars(spark, tables.table_path(data_dir, "bars_raw"), tables.fetch_runs(spark, data_dir),
                          out_dir, with_features=True)
    path = os.path.join(out_dir, "feature_data")
    columns = ["symbol", "date", "close", "close_lag_1", "close_rolling_mean", "close_rolling_std",
               "volume_rolling_mean", "daily_return"]
    if not has_data(spark, path):
        return spark.createDataFrame([], "symbol string, date date, close double, close_lag_1 double, "
                                         "close_rolling_mean double, close_rolling_std double, "
                                         "volume_rolling_mean double, daily_return double")
    return read_partitioned(spark, path).select(*columns)


def maintain_run_days(spark: SparkSession, bars_path: str, out_dir: str, files_per_batch: int = SB.FILES_PER_BATCH) -> None:
    """Append each micro-batch's kept copy of every run's days to ``out_dir/run_days``."""
    path = os.path.join(out_dir, "run_days")
    _run(SB.read_bar_stream(spark, bars_path, files_per_batch), os.path.join(out_dir, "_checkpoints", "run_days"),
         lambda batch, batch_id: SB.append_batch(SB.run_day_copies(batch), batch_id, path))


def run_status_of(spark: SparkSession, out_dir: str, fetch_runs: DataFrame) -> DataFrame:
    """Every request's status from the stored per-day state (runs without rows included)."""
    path = os.path.join(out_dir, "run_days")
    if path_exists(spark, path):
        stats = stats_from_days(SB.run_days_of(spark.read.parquet(path)))
    else:
        stats = spark.createDataFrame([], "run_id bigint, n_bars bigint, has_bad_date boolean, "
                                          "has_missing_close boolean")
    return status_from_stats(fetch_runs, stats).select("run_id", "symbol", "status", "n_bars")


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_path(spark, "stream_run_status")
    maintain_run_days(spark, tables.table_path(data_dir, "bars_raw"), out_dir)
    return run_status_of(spark, out_dir, tables.fetch_runs(spark, data_dir))


def maintain_arrivals(spark: SparkSession, bars_path: str, out_dir: str, files_per_batch: int = SB.FILES_PER_BATCH) -> None:
    """Append every valid delivered row, with its arrival time, to ``out_dir/arrivals``."""
    path = os.path.join(out_dir, "arrivals")
    rows = SB.arrival_rows(SB.read_bar_stream(spark, bars_path, files_per_batch))
    _run(rows, os.path.join(out_dir, "_checkpoints", "arrivals"),
         lambda batch, batch_id: SB.append_batch(batch, batch_id, path))


def late_bars_of(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late-bar report over every row stored so far (identical copies once)."""
    stored = spark.read.parquet(os.path.join(out_dir, "arrivals")).drop("batch_id")
    # Few rows are identical: a task that looked for them in its part of the files would hold nearly all of it.
    rows = by_series(stored, ["run_id", "date"], stored.count()).distinct()
    return late_report(rows.select("run_id", "symbol", "date", "received_at"))


def late_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_path(spark, "late_bar_report")
    maintain_arrivals(spark, tables.table_path(data_dir, "bars_raw"), out_dir)
    return late_bars_of(spark, out_dir)
