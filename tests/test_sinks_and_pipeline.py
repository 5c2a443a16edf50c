"""Writers, the download pipeline, its restart, and the incremental refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tickerlake.sinks import writers
from tickerlake.sources import tables


# Symbols and prices built here are made up for the tests.
def bars(spark, rows):
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def read(spark, path):
    return sorted((r.symbol, r.date.isoformat(), r.close) for r in writers.read_partitioned(spark, path).collect())


def test_a_table_of_many_symbols_is_listed_by_few_tasks(spark, scratch_dir):
    path, n = os.path.join(scratch_dir, "t"), writers.LISTING_TASKS + 16
    writers.write_truncate(spark.range(n).selectExpr("cast(id as string) as symbol", "id as volume"), path)
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.sparkContext.setJobGroup("listing", "read a table of many symbols")
    table = writers.read_partitioned(spark, path)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(stage).numTasks for stage in stages) <= writers.LISTING_TASKS
    assert spark.conf.get(name) == before and table.count() == n


def test_dispositions_and_odd_symbols(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    writers.write_truncate(bars(spark, [("0700", d1, 1.0), ("^B.B", d1, 2.0), ("A", d1, 3.0)]), path)
    writers.write_truncate(bars(spark, [("0700", d2, 4.0)]), path)
    assert read(spark, path) == [("0700", "2024-01-02", 4.0), ("A", "2024-01-01", 3.0), ("^B.B", "2024-01-01", 2.0)]
    writers.write_truncate(bars(spark, []), path)
    assert len(read(spark, path)) == 3
    writers.write_append(bars(spark, [("A", d1, 3.0)]), path)
    assert read(spark, path).count(("A", "2024-01-01", 3.0)) == 2
    rejected = writers.write_if_empty(spark, bars(spark, [("A", d2, 9.0), ("NEW", d2, 5.0)]), path)
    assert [r.symbol for r in rejected.collect()] == ["A"]
    assert ("NEW", "2024-01-02", 5.0) in read(spark, path) and ("A", "2024-01-02", 9.0) not in read(spark, path)
    assert writers.read_partitioned(spark, path).schema["symbol"].dataType.simpleString() == "string"


def test_warehouse_types(spark):
    df = spark.createDataFrame(
        [(1.5, 2.5, 3, 4, True, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3), "x", ["a", "b"])],
        "d double, f float, l long, i int, b boolean, dt date, ts timestamp, s string, a array<string>")
    out = writers.to_warehouse_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "double", "double", "bigint", "bigint", "boolean", "timestamp", "timestamp", "string", "string"]
    row = out.first()
    assert row.a == '["a","b"]' and row.dt == dt.datetime(2024, 1, 2)


@pytest.fixture(scope="module")
def small_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return tables.bars_raw(spark, d), tables.fetch_runs(spark, d)


def _state(spark, out_dir):
    feats = writers.read_partitioned(spark, os.path.join(out_dir, "feature_data"))
    inds = writers.read_partitioned(spark, os.path.join(out_dir, "technical_indicators"))
    return (sorted(tuple(r) for r in feats.select("run_id", "symbol", "date", "close").collect()),
            sorted(tuple(r) for r in inds.select("run_id", "date", "macd").collect()))


def test_current_table_merge_in_any_order(spark, small_tables, scratch_dir):
    from tickerlake.operators.bars import current_bars
    from tickerlake.plans.jobs import merge_into_current_table

    raw, runs = small_tables
    ids = sorted(r.run_id for r in runs.select("run_id").collect())
    early = raw.where(F.col("run_id").isin(ids[::2]))
    late = raw.where(~F.col("run_id").isin(ids[::2]))
    path = os.path.join(scratch_dir, "cur")
    for batch in (late, early, late):
        merge_into_current_table(spark, batch, runs, path)
    cols = ["symbol", "date", "run_id", "close", "volume"]
    got = writers.read_partitioned(spark, path).select(*cols)
    want = current_bars(raw, runs).select(*cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_file_rows_never_exceed_the_chunk_size(spark):
    from tickerlake.plans.runs import file_rows

    got = spark.createDataFrame([(None,), (0,), (1,), (3,), (1024,), (4999,), (5000,), (20000,)], "n int").select(
        file_rows(F.col("n"))).collect()
    assert [r[0] for r in got] == [5000, 1, 1, 2, 1024, 4096, 5000, 5000]


def test_a_symbols_rows_are_gathered_before_they_are_written(spark, scratch_dir):
    """Rows that lie scattered over tasks do not become a file per task and symbol."""
    scattered = spark.range(4_000).selectExpr("concat('S', id % 10) as symbol", "id").repartition(40)
    for name, write in (("append", writers.write_append), ("truncate", writers.write_truncate)):
        path = os.path.join(scratch_dir, name)
        write(scattered, path)
        assert len(writers.list_files(spark, path)) == 10
        assert writers.read_partitioned(spark, path).count() == 4_000


def test_merge_stopped_while_replacing_loses_nothing(spark, small_tables, scratch_dir, monkeypatch):
    from tickerlake.operators.bars import current_bars
    from tickerlake.plans.jobs import merge_into_current_table

    raw, runs = small_tables
    ids = sorted(r.run_id for r in runs.select("run_id").collect())
    early, late = raw.where(F.col("run_id").isin(ids[::2])), raw.where(~F.col("run_id").isin(ids[::2]))
    path = os.path.join(scratch_dir, "cur")
    merge_into_current_table(spark, early, runs, path)

    def stopped(df, target, **_):
        # The index's old rows are gone and the new ones not yet there.
        df.limit(0).drop("symbol").write.mode("overwrite").parquet(writers.partition_path(spark, target, "symbol", "^QIX"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(writers, "write_truncate", stopped)
        with pytest.raises(KeyboardInterrupt):
            merge_into_current_table(spark, late, runs, path)
    merge_into_current_table(spark, late, runs, path)
    cols = ["symbol", "date", "run_id", "close", "volume"]
    got = writers.read_partitioned(spark, path).select(*cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, current_bars(raw, runs).select(*cols).collect()))
