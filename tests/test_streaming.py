"""Streaming jobs give the batch answer whatever the arrival batches, across restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerlake.operators.bars import current_bars
from tickerlake.operators.quality import late_bar_report, run_status
from tickerlake.plans import streams
from tickerlake.sinks import writers
from tickerlake.sources import tables


@pytest.fixture(scope="module")
def arrivals(spark, data_root, tmp_path_factory):
    """The small bars table cut into arrival-ordered files: an early half and a late half."""
    d = os.path.join(data_root, "sf0.001")
    raw, runs = tables.bars_raw(spark, d), tables.fetch_runs(spark, d)
    folder = str(tmp_path_factory.mktemp("arrivals"))
    ordered = raw.withColumn("_slot", F.ntile(6).over(Window.orderBy("received_at", "run_id", "row_no")))
    slots = {}
    for slot in range(1, 7):
        part = os.path.join(folder, f"part-{slot}")
        ordered.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.parquet(part)
        slots[slot] = part
    return raw, runs, slots


def _feed(spark, dst, slots, which):
    for s in which:
        spark.read.parquet(slots[s]).coalesce(1).write.mode("append").parquet(dst)


def test_current_bars_stream_with_restart(spark, arrivals, scratch_dir):
    raw, runs, slots = arrivals
    inbox = os.path.join(scratch_dir, "inbox")
    out = os.path.join(scratch_dir, "out")
    _feed(spark, inbox, slots, [1, 2, 3])
    streams.maintain_current_bars(spark, inbox, runs, out, files_per_batch=1, with_features=True)
    _feed(spark, inbox, slots, [4, 5, 6])
    streams.maintain_current_bars(spark, inbox, runs, out, files_per_batch=1, with_features=True)
    got = writers.read_partitioned(spark, os.path.join(out, "current_bars")).select(
        "symbol", "date", "run_id", "close", "volume")
    want = current_bars(raw, runs).select("symbol", "date", "run_id", "close", "volume")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("files_per_batch", [1, 3, 6])
def test_run_status_and_late_bars_stream(spark, arrivals, scratch_dir, files_per_batch):
    raw, runs, slots = arrivals
    inbox = os.path.join(scratch_dir, "inbox")
    out = os.path.join(scratch_dir, "out")
    _feed(spark, inbox, slots, [1, 2, 3, 4, 5, 6])
    streams.maintain_run_days(spark, inbox, out, files_per_batch)
    streams.maintain_arrivals(spark, inbox, out, files_per_batch)
    got = streams.run_status_of(spark, out, runs)
    want = run_status(runs, raw).select("run_id", "symbol", "status", "n_bars")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    valid = raw.distinct().withColumn("date", F.try_to_date(F.substring("bar_date", 1, 10), "yyyy-MM-dd")) \
        .where(F.col("date").isNotNull() & F.substring("bar_date", 1, 10).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    batch = late_bar_report(valid.select("run_id", "symbol", "date", "received_at"))
    assert sorted(map(tuple, streams.late_bars_of(spark, out).collect())) == sorted(map(tuple, batch.collect()))


def test_streams_keep_no_state(spark, arrivals, scratch_dir):
    """State stores would grow with the runs; all that a stream remembers is in its tables."""
    _, runs, slots = arrivals
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    _feed(spark, inbox, slots, [1, 2])
    streams.maintain_current_bars(spark, inbox, runs, out)
    streams.maintain_run_days(spark, inbox, out)
    for name in ("current", "run_days"):
        assert not os.path.exists(os.path.join(out, "_checkpoints", name, "state"))
