"""Hand-worked prices for the research operators and the audit of published tables."""

import datetime as dt
import os

import numpy as np
import pytest

from tickerlake.operators import research
from tickerlake.operators.bars import scan_requests
from tickerlake.operators.quality import published_table_audit
from tickerlake.plans import jobs


def test_momentum_holds_a_fifth_of_the_winners(spark):
    """Made-up exchange: six symbols a year ago at 100, two tied winners, one of them delisted before the month it is held."""
    first = {"A": 150.0, "B": 150.0, "C": 120.0, "D": 90.0, "E": 80.0, "F": 70.0}
    rows = [(s, dt.date(2020, 1, 31), 100.0) for s in first] + [(s, dt.date(2021, 1, 29), v) for s, v in first.items()]
    rows += [(s, dt.date(2021, 2, 26), 2 * v) for s, v in first.items() if s != "A"] + [("Z", dt.date(2021, 2, 1), 5.0), ("C", dt.date(2021, 2, 1), 1.0)]
    prices = spark.createDataFrame(rows, "symbol string, date date, adj_close double")
    listing = spark.createDataFrame([(s, "X") for s in [*first, "Z"]], "symbol string, exchange string")
    out = research.momentum_portfolio(prices, listing).collect()
    # Six symbols give two places: A and B, of which A has no bars and B doubles.
    assert [tuple(r) for r in out] == [("X", 2021, 2, 6, 2, 0.5, 1.5)]
    ten = research.momentum_portfolio(prices.where("symbol != 'F'"), listing).collect()
    # Five symbols give one place; A wins the tie by its name.
    assert [tuple(r)[3:] for r in ten] == [(5, 1, 0.0, 1.0)]


def test_rank_correlation_with_ties(spark):
    """Made-up indicator values 1 1 2 3 4 against next returns 0 0 1 2 2 (in per cent), against pandas' Spearman."""
    import pandas as pd

    x, y = [1.0, 1.0, 2.0, 3.0, 4.0], [0.0, 0.0, 0.01, 0.02, 0.02]
    names = list(research.COMPARABLE)
    rows = [(f"S{i}", dt.date(2021, 1, 4), *[0.0 if n == "daily_return" else v for n in names]) for i, v in enumerate(x)]
    rows += [(f"S{i}", dt.date(2021, 1, 5), *[v if n == "daily_return" else None for n in names]) for i, v in enumerate(y)]
    ind = spark.createDataFrame(rows, "symbol string, date date, " + ", ".join(f"{n} double" for n in names))
    out = {r.indicator: r for r in research.predictive_power(ind).collect()}
    assert set(out) == set(names) - {"daily_return"}
    assert out["rsi_14"].n_days == 1 and out["rsi_14"].stddev_ic is None
    assert out["rsi_14"].mean_ic == pytest.approx(pd.Series(x).rank().corr(pd.Series(y).rank()))


def test_rank_correlations_store_no_copy_of_the_table(spark, data_root, monkeypatch):
    def refused(df):
        raise AssertionError("stored a copy")

    monkeypatch.setattr(research, "materialize", refused)
    assert jobs.predictive_power(spark, os.path.join(data_root, "sf0.001")).count() > 0


def test_audit_finds_missing_repeated_and_outdated_days(spark):
    day = lambda n: dt.date(2021, 1, n)
    schema = "symbol string, date date, close double, volume long"
    current = spark.createDataFrame([("A", day(1), 1.0, 5), ("A", day(2), 2.0, None), ("A", day(3), None, 7), ("A", day(4), 4.0, 8),
                                     ("B", day(1), 1.0, 1), ("C", day(1), 1.0, 1)], schema)
    published = spark.createDataFrame([("A", day(1), 1.0, 5), ("A", day(1), 1.5, 5), ("A", day(2), 2.0, None), ("A", day(3), 3.0, 7),
                                       ("B", day(1), 1.0, 1)], schema)
    rows = {r.symbol: tuple(r)[1:] for r in published_table_audit(published, current).collect()}
    assert rows == {"A": (4, 4, 1, 1, 2, False), "B": (1, 1, 0, 0, 0, True), "C": (1, 0, 1, 0, 0, False)}


def test_forecasts_keep_up_with_their_baselines(spark, data_root):
    for sf in ("sf0.01", "sf0.1"):
        rows = jobs.forecast_backtest(spark, os.path.join(data_root, sf)).toPandas()
        for name, most in (("return", 1.05), ("volatility", 1.0)):
            r = rows[rows.forecast == name]
            total = lambda c: np.sqrt((r.n_bars * r[c] ** 2).sum() / r.n_bars.sum())
            print(sf, name, len(r), total("rmse"), total("baseline_rmse"))
            assert len(r) > 0 and total("rmse") < most * total("baseline_rmse")


def test_a_month_is_forecast_from_earlier_ones_only(spark):
    """The label is twice the feature until May and three times after: only later months may know it."""
    rows = [(dt.date(2021, m, d), dt.date(2021, m, d + 1), float(d % 7), (2.0 if m < 5 else 3.0) * (d % 7)) for m in range(1, 8) for d in range(1, 28)]
    df = spark.createDataFrame(rows, "date date, known date, x double, label double")
    fits = {r.month: r.fit for r in research.walk_forward(df, ["x"], "label", "known", "2021-02-01").where("x = 6").selectExpr(
        "month(date) as month", "fit").distinct().collect()}
    assert [round(fits[m]) for m in (2, 3, 4, 5)] == [12] * 4 and 12.5 < fits[6] < fits[7] < 18


def test_requests_of_one_symbol_meet_only_their_own_days(spark):
    first = dt.date(2019, 12, 25)
    bars = spark.createDataFrame([("I", first + dt.timedelta(n), 7, float(n)) for n in range(600)], "symbol string, date date, run_id long, close double")
    runs = [(1, "I", "2019-12-30", "2020-01-02"), (2, "I", "2020-06-01", "2020-06-01"), (3, "I", "1900-01-01", "2500-01-01"), (4, "I", "junk", "2020-01-01"),
            (5, "i", "2020-01-01", "2021-01-01"), (6, "I", "2021-08-15", "2022-01-01")]
    out = scan_requests(bars, spark.createDataFrame(runs, "run_id long, symbol string, start_date string, end_date string")).collect()
    assert {i: sum(r.run_id == i for r in out) for i in range(1, 7)} == {1: 3, 2: 0, 3: 600, 4: 0, 5: 0, 6: 1}
    assert {r.close for r in out if r.run_id == 1} == {5.0, 6.0, 7.0}
