"""Features and indicators on a small hand-built series with known values.

The series is 70 weekday bars of one symbol built from simple formulas; the
expected values were worked out by hand from the indicator definitions.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.operators.features import add_features
from tickerlake.operators.indicators import add_indicators


def golden_rows(n=70, symbol="AAA"):
    rows, day = [], dt.date(2024, 1, 1)
    for i in range(n):
        while day.weekday() >= 5:
            day += dt.timedelta(days=1)
        close = 100 + (7 * i % 11) + i / 2
        rows.append((symbol, day, float(close), close + 1 + (i % 3), close - 1 - (i % 2),
                     float(close), 1000 + 100 * (3 * i % 7)))
        day += dt.timedelta(days=1)
    return rows


SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume long"

EXPECTED = {
    # column: values at i = 0, 1, 8, 9, 19, 69
    "close_lag_1": [None, 100, 108.5, 105, 114, 137],
    "close_lag_5": [None, None, 111.5, 108, 117, 140],
    "close_rolling_mean": [None, None, None, 107.35, 111.95, 137.15],
    "close_rolling_std": [None, None, None, 4.028027, 3.744997, 4.028027],
    "volume_rolling_mean": [None, None, None, 1300, 1290, 1310],
    "volume_rolling_std": [None, None, None, 226.077666, 202.484567, 202.484567],
    "day_of_week": [0, 1, 3, 4, 4, 4],
    "daily_return": [None, 0.075, -0.032258, 0.071429, -0.030702, 0.054745],
    "low_14": [99, 99, 99, 99, 103.5, 129.5],
    "high_14": [101, 109.5, 113, 113.5, 120.5, 145.5],
    "macd": [0, 0.168269, 0.184558, 0.432061, 1.008829, 3.528393],
    "macds": [0, 0.093483, 0.261816, 0.299961, 0.882813, 3.237098],
    "macdh": [0, 0.074786, -0.077258, 0.1321, 0.126016, 0.291295],
    "rsi_14": [None, 100, 52.804102, 62.683776, 52.252375, 58.653005],
    "boll": [100, 103.75, 106.777778, 107.35, 109.65, 134.85],
    "boll_ub": [None, 114.356602, 114.411766, 115.406054, 118.571293, 143.771293],
    "boll_lb": [None, 93.143398, 99.143789, 99.293946, 100.728707, 125.928707],
    "close_30_sma": [100, 103.75, 106.777778, 107.35, 109.65, 132.183333],
    "close_60_sma": [100, 103.75, 106.777778, 107.35, 109.65, 124.733333],
    "cci_20": [None, 66.666667, -30.656934, 105.718585, 13.793103, 167.889908],
    "stoch_k": [50, 80.952381, 42.857143, 93.103448, 41.176471, 93.75],
    "stoch_d": [50, 65.47619, 67.857143, 67.939245, 62.799564, 83.210784],
    "dx": [0, 100, 0.525797, 17.373589, 0.40962, 19.491069],
    "adx": [0, 58.333333, 20.481086, 19.561436, 7.218903, 14.361455],
    "adxr": [0, 34.027778, 34.134056, 29.821353, 9.800434, 12.524882],
    "wr_14": [-50, -19.047619, -57.142857, -6.896552, -58.823529, -6.25],
    "ema_20": [100, 103.9375, 107.073178, 107.890411, 111.154706, 134.927954],
}
POSITIONS = [0, 1, 8, 9, 19, 69]


@pytest.fixture(scope="module")
def golden_table(spark):
    bars = spark.createDataFrame(golden_rows(), SCHEMA)
    out = add_indicators(add_features(bars, ["symbol"]), ["symbol"])
    return out.orderBy("date").toPandas()


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_golden_column(golden_table, column):
    got = golden_table[column].tolist()
    for pos, want in zip(POSITIONS, EXPECTED[column]):
        value = got[pos]
        if want is None:
            assert value is None or value != value, (column, pos, value)
        else:
            assert value == pytest.approx(want, abs=1e-6), (column, pos, value)


def test_long_series_matches_recurrence(spark):
    """Exponential means stay exact across block boundaries of a long series."""
    import pandas as pd

    rows = golden_rows(5000)
    bars = spark.createDataFrame(rows, SCHEMA)
    got = add_indicators(bars, ["symbol"]).orderBy("date").select("ema_20", "macd", "adx").toPandas()
    close = pd.Series([r[5] for r in rows])
    ref = close.ewm(span=20, adjust=True).mean()
    assert (got["ema_20"] - ref).abs().max() < 1e-9
    macd = close.ewm(span=12, adjust=True).mean() - close.ewm(span=26, adjust=True).mean()
    assert (got["macd"] - macd).abs().max() < 1e-9
    assert got["adx"].notna().all()


def test_flat_series(spark):
    rows = [("F", r[1], 10.1, 10.1, 10.1, 10.1, 0) for r in golden_rows(40)]
    out = add_indicators(spark.createDataFrame(rows, SCHEMA), ["symbol"]).toPandas()
    for c in ["rsi_14", "cci_20", "stoch_k", "stoch_d", "wr_14"]:
        assert out[c].isna().all(), c
    assert (out["adx"] == 0).all()
    assert out["macd"].abs().max() < 1e-12


def test_symbols_do_not_interact(spark):
    a = golden_rows(70, "A")
    b = [("B",) + r[1:5] + (r[5] * 2, r[6]) for r in golden_rows(70, "B")]
    both = add_indicators(spark.createDataFrame(a + b, SCHEMA), ["symbol"])
    alone = add_indicators(spark.createDataFrame(a, SCHEMA), ["symbol"])
    x = both.where(F.col("symbol") == "A").orderBy("date").toPandas()
    y = alone.orderBy("date").toPandas()
    pd_cols = ["macd", "rsi_14", "adx", "cci_20", "ema_20"]
    assert (x[pd_cols].fillna(-1) - y[pd_cols].fillna(-1)).abs().max().max() < 1e-12
