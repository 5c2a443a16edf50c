"""Edge cases of the feature, indicator and validation operators on small built inputs."""

import datetime as dt
import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerlake.functions.columns import local_trading_day
from tickerlake.functions.ewm import ema, smma, with_ewm
from tickerlake.operators.bars import current_bars, run_bars
from tickerlake.operators.features import add_features, gate_missing_close
from tickerlake.operators.indicators import add_indicators, known_indicators
from tickerlake.operators.quality import (indicator_input_guard, required_columns_check, run_status,
                                          unknown_indicator_report)
from tickerlake.sources.tables import BARS_RAW_SCHEMA, FETCH_RUNS_SCHEMA

from .test_golden import SCHEMA, golden_rows

# Every bar, request and date text in this file is made up for the tests; the
# malformed day strings are deliberately corrupted inputs.
RAW_COLUMNS = [f.name for f in BARS_RAW_SCHEMA.fields]
HEADER = ["Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits"]
T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


def raw_row(run_id, symbol, bar_date, close, volume=100, row_no=0, high=None, low=None, received=T0):
    high = close if high is None else high
    low = close if low is None else low
    return (run_id, symbol, bar_date, close, high, low, close, volume, 0.0, 0.0, row_no, received)


def run_row(run_id, symbol, requested, header=HEADER, indicators=None, disposition=None, chunk=None):
    return (run_id, symbol, "2024-01-01", "2024-12-31", requested, header, indicators, disposition, chunk)


def test_trading_day_parsing(spark):
    rows = [("2024-01-01 00:00:00+09:00",), ("2023-12-31 00:00:00-05:00",), ("",), ("NaT",), ("0000-00-00",),
            ("31/12/2018",), ("2024-02-30 00:00:00+00:00",), (None,), ("2024-02-29",)]
    got = spark.createDataFrame(rows, "s string").select(local_trading_day("s").alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2024, 1, 1), dt.date(2023, 12, 31), None, None, None, None, None, None,
                                  dt.date(2024, 2, 29)]


def test_zoned_date_calendar_parts(spark):
    raw = spark.createDataFrame([raw_row(1, "Z", "2024-01-01 00:00:00+09:00", 10.0)], BARS_RAW_SCHEMA)
    runs = spark.createDataFrame([run_row(1, "Z", T0)], FETCH_RUNS_SCHEMA)
    row = add_features(current_bars(raw, runs), ["symbol"]).first()
    assert (row.date, row.day_of_week, row.month, row.year) == (dt.date(2024, 1, 1), 0, 1, 2024)


def test_zero_close_returns(spark):
    bars = spark.createDataFrame([("Z", dt.date(2024, 1, d), 1.0, 1.0, 1.0, c, 1) for d, c in
                                  [(1, 10.0), (2, 0.0), (3, 5.0)]], SCHEMA)
    got = [r.daily_return for r in add_features(bars, ["symbol"]).orderBy("date").collect()]
    assert got == [None, -1.0, None]


def test_short_series(spark):
    bars = spark.createDataFrame(golden_rows(3), SCHEMA)
    out = add_indicators(add_features(bars, ["symbol"]), ["symbol"]).orderBy("date").toPandas()
    assert out["close_rolling_mean"].isna().all() and out["close_rolling_std"].isna().all()
    assert out["low_14"].notna().all() and out["high_14"].notna().all()


def test_missing_volume_blanks_full_windows(spark):
    rows = golden_rows(40)
    rows[20] = rows[20][:6] + (None,)
    out = add_features(spark.createDataFrame(rows, SCHEMA), ["symbol"]).orderBy("date").toPandas()
    blank = out["volume_rolling_mean"].isna()
    assert blank[:9].all() and blank[20:30].all() and not blank[9:20].any() and not blank[30:].any()


def test_newer_run_wins_and_copies_keep_larger_volume(spark):
    raw = spark.createDataFrame([
        raw_row(1, "A", "2024-01-02 00:00:00-05:00", 10.0, 100),
        raw_row(2, "A", "2024-01-02 00:00:00-05:00", 11.0, 50),
        raw_row(2, "A", "2024-01-02 00:00:00-05:00", 12.0, 70, row_no=1),
        raw_row(2, "A", "2024-01-02 00:00:00-05:00", 13.0, None, row_no=1),
        raw_row(1, "A", "2024-01-03 00:00:00-05:00", float("nan"), 100),
        raw_row(1, "A", "junk", 99.0),
    ], BARS_RAW_SCHEMA)
    runs = spark.createDataFrame([run_row(1, "A", T0), run_row(2, "A", T0 + dt.timedelta(days=1))],
                                 FETCH_RUNS_SCHEMA)
    cur = {r.date.day: r for r in current_bars(raw, runs).collect()}
    assert cur[2].run_id == 2 and cur[2].close == 12.0 and cur[2].volume == 70
    assert cur[3].run_id == 1 and cur[3].close is None
    per_run = {(r.run_id, r.date.day): r.close for r in run_bars(raw).collect()}
    assert per_run == {(1, 2): 10.0, (2, 2): 12.0, (1, 3): None}


def test_missing_close_gate_withholds_whole_series(spark):
    a = [("A", d, 1.0, 1.0, 1.0, 1.0, 1) for d in (dt.date(2024, 1, 1), dt.date(2024, 1, 2))]
    b = [("B", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, None, 1), ("B", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 2.0, 1)]
    kept = gate_missing_close(spark.createDataFrame(a + b, SCHEMA), ["symbol"])
    assert sorted({r.symbol for r in kept.collect()}) == ["A"]


def test_run_status_order_and_header_checks(spark):
    header_no_volume = ["Date", "Open", "High", "Low", "Close", "volume"]
    raw = spark.createDataFrame([
        raw_row(2, "B", "2024-01-02 00:00:00-05:00", 1.0),
        raw_row(3, "C", "2024-01-02 00:00:00-05:00", 1.0), raw_row(3, "C", "NaT", 1.0, row_no=1),
        raw_row(4, "D", "2024-01-02 00:00:00-05:00", float("nan")),
        raw_row(5, "E", "2024-01-02 00:00:00-05:00", 1.0), raw_row(5, "E", "2024-01-02 00:00:00-05:00", 1.0),
    ], BARS_RAW_SCHEMA)
    runs = spark.createDataFrame([
        run_row(1, "a ", T0, header=[]), run_row(2, "B", T0, header=header_no_volume),
        run_row(3, "C", T0), run_row(4, "D", T0), run_row(5, "E", T0),
    ], FETCH_RUNS_SCHEMA)
    got = {r.run_id: (r.status, r.n_bars) for r in run_status(runs, raw).collect()}
    assert got == {1: ("no_data", 0), 2: ("missing_columns", 1), 3: ("bad_date", 1), 4: ("missing_close", 1),
                   5: ("ok", 1)}
    checks = {r.run_id: (list(r.missing), r.first_missing, r.passes) for r in required_columns_check(runs).collect()}
    assert checks[2] == (["Volume"], "Volume", False) and checks[5] == ([], None, True) and 1 not in checks
    guard = {r.run_id: (list(r.missing), r.computed) for r in indicator_input_guard(runs).collect()}
    assert guard[2] == ([], True)


def test_unknown_indicator_names(spark):
    runs = spark.createDataFrame([
        run_row(1, "A", T0, indicators=["macd", "nope", "wr_14", "nope", "MACD"]),
        run_row(2, "A", T0, indicators=None), run_row(3, "A", T0, indicators=[]),
    ], FETCH_RUNS_SCHEMA)
    got = sorted((r.run_id, r.name, r.position) for r in unknown_indicator_report(runs).collect())
    assert got == [(1, "MACD", 4), (1, "nope", 1)]
    assert known_indicators(["macd", "nope", "wr_14"]) == (["macd", "wr_14"], ["nope"])


def test_indicator_guard_returns_input_unchanged(spark):
    bars = spark.createDataFrame(golden_rows(5), SCHEMA).drop("high")
    assert add_indicators(bars, ["symbol"]).columns == bars.columns


def test_shuffled_and_interleaved_symbols(spark):
    a = golden_rows(70, "A")
    b = [("B",) + r[1:5] + (r[5] * 3, r[6]) for r in golden_rows(70, "B")]
    mixed = a + b
    import random
    random.Random(3).shuffle(mixed)
    cols = ["macd", "rsi_14", "adx", "cci_20", "ema_20", "close_rolling_std", "daily_return"]
    one = add_indicators(add_features(spark.createDataFrame(mixed, SCHEMA).repartition(5), ["symbol"]), ["symbol"])
    alone = add_indicators(add_features(spark.createDataFrame(b, SCHEMA), ["symbol"]), ["symbol"])
    x = one.where(F.col("symbol") == "B").orderBy("date").toPandas()[cols].fillna(-1e9)
    y = alone.orderBy("date").toPandas()[cols].fillna(-1e9)
    assert (x - y).abs().max().max() < 1e-9


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=1, max_size=400),
       span=st.integers(min_value=2, max_value=60))
def test_exponential_mean_matches_pandas(spark, values, span):
    df = spark.createDataFrame([("S", i, i, v) for i, v in enumerate(values)], "symbol string, d long, t long, x double")
    out = with_ewm(df, [ema("x", "e", span), smma("x", "s", span)], ["symbol"], ["d"], "t").orderBy("d").toPandas()
    series = pd.Series(values)
    want_e = series.ewm(span=span, adjust=True).mean()
    want_s = series.ewm(alpha=1 / span, adjust=True).mean()
    scale = max(1.0, series.abs().max())
    assert ((out["e"] - want_e).abs() <= 1e-9 * scale).all()
    assert ((out["s"] - want_s).abs() <= 1e-9 * scale).all()


@pytest.mark.parametrize("span", [2, 6, 200, 1000])
def test_exponential_mean_long_series(spark, span):
    n = 6000
    values = [math.sin(i / 7.0) * 50 + 100 + (i % 13) for i in range(n)]
    df = spark.createDataFrame([("S", i, i, v) for i, v in enumerate(values)], "symbol string, d long, t long, x double")
    out = with_ewm(df, [ema("x", "e", span)], ["symbol"], ["d"], "t").orderBy("d").toPandas()
    want = pd.Series(values).ewm(span=span, adjust=True).mean()
    assert (out["e"] - want).abs().max() < 1e-8
