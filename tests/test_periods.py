"""Indicators by period agree with the default ones and with a plain recurrence."""

import math

from pyspark.sql import functions as F

from tickerlake.operators.indicators import add_indicators
from tickerlake.operators.periods import add_indicators_by_period, parse_names

from .test_golden import SCHEMA, golden_rows


def test_default_periods_give_the_default_indicators(spark):
    bars = spark.createDataFrame(golden_rows(), SCHEMA)
    names = ["rsi_14", "close_30_sma", "cci_20", "wr_14", "ema_20"]
    found = add_indicators_by_period(bars, ["symbol"], names).orderBy("date").collect()
    expected = add_indicators(bars, ["symbol"]).orderBy("date").collect()
    for a, b in zip(found, expected, strict=True):
        for n in names:
            assert (a[n] is None) == (b[n] is None) and (a[n] is None or math.isclose(a[n], b[n], rel_tol=1e-9))


def test_long_and_short_periods_and_wilder(spark):
    bars = spark.createDataFrame(golden_rows(300), SCHEMA)
    rows = add_indicators_by_period(bars, ["symbol"], ["ema_5", "ema_200", "adx_wilder"]).orderBy("date").collect()
    dx = [r.dx for r in add_indicators(bars, ["symbol"]).orderBy("date").collect()]
    for name, series, beta in [("ema_5", [r.close for r in rows], 4 / 6), ("ema_200", [r.close for r in rows], 199 / 201),
                               ("adx_wilder", dx, 13 / 14)]:
        total = weight = 0.0
        for r, x in zip(rows, series, strict=True):
            total, weight = total * beta + x, weight * beta + 1
            assert math.isclose(r[name], total / weight, rel_tol=1e-9, abs_tol=1e-9)


def test_unknown_names_are_skipped():
    assert parse_names(["rsi_1", "rsi_06", "RSI_6", "close_9_sma", "close_9_sma", "ema_2"]) == {
        "close_9_sma": ("sma", 9), "ema_2": ("ema", 2)}
