"""Work that must stay small for one task, or be done once, when the tables are large."""

import datetime as dt
import os

import pytest

from tickerlake.config import INDICATOR_COLUMNS
from tickerlake.operators import models
from tickerlake.operators.features import FEATURE_COLUMNS
from tickerlake.operators.quality import bar_quality_report
from tickerlake.plans import streams
from tickerlake.sources.tables import BARS_RAW_SCHEMA

from .test_edge_cases import T0, raw_row


# Every bar and request in this file is made up for the tests.
def made_up_bars(days=20):
    return [raw_row(run, symbol, f"2024-01-{d:02d}", 10.0 + d * run) for run, symbol in ((1, "A"), (2, "^QIX")) for d in range(1, days + 1)]


def collapsed_after_the_shuffle(df):
    """Whether no task collapses rows as they are read: the plan is printed from the result down to the files."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rfind("Aggregate(") < plan.rfind("REPARTITION_BY_NUM")


def test_quality_report_collapses_copies_in_tasks_that_grow_in_number(spark):
    rows = made_up_bars()
    report = bar_quality_report(spark.createDataFrame(rows + rows[:3], BARS_RAW_SCHEMA))
    assert collapsed_after_the_shuffle(report)
    assert {r.run_id: (r.n_rows, r.n_copies, r.n_conflicts) for r in report.collect()} == {1: (23, 3, 0), 2: (20, 0, 0)}


def test_late_bars_collapse_copies_in_tasks_that_grow_in_number(spark, scratch_dir):
    early = raw_row(1, "A", "2024-01-09", 1.0)
    late = raw_row(2, "A", "2024-01-02", 1.0, received=T0 + dt.timedelta(hours=1))
    raw = spark.createDataFrame([early, late, late], BARS_RAW_SCHEMA)
    raw.selectExpr("*", "to_date(bar_date) as date", "0L as batch_id").write.parquet(os.path.join(scratch_dir, "arrivals"))
    report = streams.late_bars_of(spark, scratch_dir)
    assert collapsed_after_the_shuffle(report)
    assert sorted(tuple(r) for r in report.collect()) == [(1, 1, 0, 0), (2, 1, 1, 7)]


@pytest.mark.parametrize("forecast, columns", [
    (models.next_day_direction, ["label", *models.FEATURES]),
    (models.next_day_return_forecast, ["label", *models.FEATURES]),
    (models.volatility_forecast, ["_future_vol", "_vol21", *models.VOLATILITY_FEATURES]),
])
def test_models_store_only_what_they_read(spark, monkeypatch, forecast, columns):
    names = [*FEATURE_COLUMNS, "open", "high", "low", "close", "volume", "low_14", "high_14", *INDICATOR_COLUMNS]
    table = spark.createDataFrame([], "symbol string, date date, " + ", ".join(f"{c} double" for c in names))
    stored = []
    monkeypatch.setattr(models, "materialize", lambda df: stored.append(df.columns) or df)
    assert forecast(table).count() == 0
    assert [sorted(c) for c in stored] == [sorted(["symbol", "date", *columns])]
