"""Ranks and medians over whole markets, on hand-worked rows made up for the tests."""

import datetime as dt

from tickerlake.operators.analytics import exchange_daily_summary
from tickerlake.operators.positions import exact_median
from tickerlake.operators.signals import cross_section_return_rank

DAY = dt.date(2024, 1, 2)


def test_ranks_with_ties_and_far_values(spark):
    returns = {"A": 0.0, "B": 8.9, "C": 0.0, "D": -0.5, "E": 3.0, "F": None}
    df = spark.createDataFrame([(DAY, s, r) for s, r in returns.items()], "date date, symbol string, daily_return double")
    got = {r.symbol: (r["rank"], r.n_symbols, r.pct) for r in cross_section_return_rank(df).collect()}
    assert got == {"B": (1, 5, 0.0), "E": (2, 5, 0.25), "A": (3, 5, 0.5), "C": (3, 5, 0.5), "D": (5, 5, 1.0)}


def test_medians_of_odd_even_and_missing_groups(spark):
    rows = [("x", 1.0), ("x", 5.0), ("x", 2.0), ("y", 0.1), ("y", 0.1), ("y", 0.3), ("y", 0.7), (None, 4.0), ("z", None)]
    got = exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()
    assert {r.k: round(r["median"], 12) for r in got} == {"x": 2.0, "y": 0.2, None: 4.0}


def test_summary_keeps_unlisted_symbols_and_days_without_returns(spark):
    returns = spark.createDataFrame([(DAY, "A", 10, 0.1), (DAY, "B", 20, 0.3), (DAY, "U", 5, None)],
                                    "date date, symbol string, volume long, daily_return double")
    tickers = spark.createDataFrame([("A", "NXA"), ("B", "NXA")], "symbol string, exchange string")
    got = {r.exchange: (r.n_symbols, r.total_volume, r.median_return) for r in exchange_daily_summary(returns, tickers).collect()}
    assert got == {"NXA": (2, 30, 0.2), None: (1, 5, None)}
