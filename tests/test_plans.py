"""Physical plans: shuffles only where the work needs them, pruned scans, no Python on the hot path."""

import os

from tickerlake.operators import features
from tickerlake.plans import jobs
from tickerlake.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_table_plan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = plan_text(jobs.current_indicator_frame(spark, d))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One shuffle to merge deliveries per (symbol, date), one to lay out each symbol's series.
    assert len(exchanges) == 2, exchanges
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "row_no" not in plan.split("FileScan parquet")[1].split("]")[0]


def test_index_series_filter_reaches_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = plan_text(jobs.rolling_beta_to_index(spark, d))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,^QIX)]" in plan


def test_top_movers_uses_group_limit(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    df = jobs.top_movers(spark, d)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_run_tables_read_raw_bars_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for job in (jobs.feature_table, jobs.indicator_table):
        plan = plan_text(job(spark, d))
        assert plan.count("bars_raw.parquet") == 1 and plan.count("Exchange hashpartitioning(run_id") <= 3


def test_tasks_for_series_grow_with_the_table(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "sf0.001")
    rows = tables.bars_raw(spark, d).count()
    monkeypatch.setattr(features, "SERIES_TASK_ROWS", rows // 40)
    tasks = jobs.current_indicator_frame(spark, d).rdd.getNumPartitions()
    assert 40 <= tasks <= 42
