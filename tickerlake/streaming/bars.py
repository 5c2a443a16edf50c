"""Structured Streaming over raw bar deliveries.

Raw bars arrive in files as download runs land.  No job keeps streaming state:
each micro-batch is reduced on its own, and reductions of several batches are
combined by the same maximum that made them, in any order.

* **current bars** - a batch's latest row of each ``(symbol, date)`` is merged
  into a stored table partitioned by symbol, where the latest request wins, so a
  late row from an older run never overwrites a newer one.
* **features** - after each merge, the touched symbols' features are
  recomputed from the stored current bars and their partitions replaced, so a
  late or revised bar updates every later bar that depends on it.
* **run days** - a batch's ``(run_id, date)`` rows are appended; a run's status
  is read from the combined rows of each of its days.

A replayed batch changes no result, so a restart from the checkpoint neither
loses nor repeats rows.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.columns import is_missing, local_trading_day
from tickerlake.operators.features import FEATURE_COLUMNS, add_features, gate_missing_close
from tickerlake.sinks.writers import partition_path, path_exists, read_partitioned, write_truncate
from tickerlake.sources.tables import BARS_RAW_SCHEMA

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1_000


def read_bar_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw bars as a stream from a folder of files (or one file) with the declared schema."""
    if not os.path.isdir(path) and not path.endswith("]"):
        # A file stream watches folders; a one-character class turns a file into a glob of itself.
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(BARS_RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def refresh_features(spark: SparkSession, current_path: str, feature_path: str, touched: DataFrame) -> None:
    """Recompute the touched symbols' feature rows from the stored current bars."""
    bars = read_partitioned(spark, current_path).join(touched, "symbol", "left_semi")
    rows = add_features(gate_missing_close(bars, ["symbol"]).select(
        "symbol", "date", "open", "high", "low", "close", "volume"), ["symbol"])
    rows = rows.select("symbol", "date", "open", "high", "low", "close", "volume", *FEATURE_COLUMNS)
    write_truncate(rows, feature_path, gather=False)
    gated_out = touched.join(rows.select("symbol").distinct(), "symbol", "left_anti")
    if path_exists(spark, feature_path):
        empty = rows.limit(0).drop("symbol")
        for row in gated_out.toLocalIterator():
            target = partition_path(spark, feature_path, "symbol", row["symbol"])
            if path_exists(spark, target):
                empty.write.mode("overwrite").parquet(target)


def _kept_copies(rows: DataFrame) -> DataFrame:
    """Per (run_id, date) the copy that counts, chosen as in batch validation."""
    picked = rows.groupBy("run_id", "date").agg(F.max(F.struct("volume", "closed")).alias("_w"))
    return picked.select("run_id", "date", "_w.volume", "_w.closed")


def run_day_copies(bars_raw: DataFrame) -> DataFrame:
    """A batch's kept copy of each (run_id, date); rows without a valid day share the key ``(run_id, NULL)``."""
    return _kept_copies(bars_raw.select("run_id", local_trading_day("bar_date").alias("date"), "volume",
                                        (~is_missing("close")).alias("closed")))


def run_days_of(copies: DataFrame) -> DataFrame:
    """(run_id, date, miss) from the copies kept by all batches: whether the day misses its close."""
    return _kept_copies(copies).select("run_id", "date", (~F.col("closed")).alias("miss"))


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append the batch's rows tagged with its id (a replay appends identical rows)."""
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def arrival_rows(bar_stream: DataFrame) -> DataFrame:
    """Valid raw rows reduced to what lateness needs (copies collapse when read)."""
    return bar_stream.withColumn("date", local_trading_day("bar_date")).where(F.col("date").isNotNull())
