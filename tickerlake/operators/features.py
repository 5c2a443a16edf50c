"""Lag, rolling, calendar and return features over ordered bar series.

Every function takes the series key (``keys``, e.g. ``["symbol"]`` or
``["run_id"]``) and the order column, and works on one window partitioning:
Spark plans all lags and rolling statistics of one call as a single Window
node after one exchange on the key.  Offsets count bars, never calendar days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.config import LAG_DAYS, ROLLING_WINDOW
from tickerlake.functions.columns import is_missing, safe_ratio, weekday_monday0


# A series window holds its task's rows several times over; so many rows take a few hundred MB.
SERIES_TASK_ROWS = 250_000
SMALL_TASK_ROWS = 2_000


def series_tasks(rows: int, cores: int) -> int:
    """Tasks for series work over ``rows`` rows: one for each core if the table is large enough, and more as it grows."""
    return max(1, min(cores, math.ceil(rows / SMALL_TASK_ROWS)), math.ceil(rows / SERIES_TASK_ROWS))


def by_series(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Lay rows out by series key over a number of tasks that grows with ``rows``.

    Left alone, Spark joins partitions by their size in bytes, small as shuffled
    columns and many times larger in the sorts and buffers of series windows.
    The window operators downstream reuse this partitioning and add no shuffle.
    """
    return df.repartition(series_tasks(rows, df.sparkSession.sparkContext.defaultParallelism), *keys)


def series_window(keys: list[str], order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(keys: list[str], rows: int, order: str = "date") -> Window:
    """This bar and the ``rows - 1`` bars before it."""
    return series_window(keys, order).rowsBetween(-(rows - 1), Window.currentRow)


def lag_columns(column: str, lag_days: int, keys: list[str], order: str = "date",
                as_double: bool = False) -> dict[str, Column]:
    """``{column}_lag_{i}`` for i = 1..lag_days; nothing when lag_days <= 0."""
    w = series_window(keys, order)
    out = {}
    for i in range(1, lag_days + 1):
        c = F.lag(column, i).over(w)
        out[f"{column}_lag_{i}"] = c.cast("double") if as_double else c
    return out


def full_window_mean(column: str, window: int, keys: list[str], order: str = "date") -> Column:
    """Mean over the last ``window`` bars, NULL unless all of them exist and are non-NULL."""
    w = trailing(keys, window, order)
    return F.when(F.count(column).over(w) == window, F.avg(column).over(w))


def full_window_std(column: str, window: int, keys: list[str], order: str = "date") -> Column:
    """Sample standard deviation over a full window of non-NULL values."""
    w = trailing(keys, window, order)
    return F.when(F.count(column).over(w) == window, F.stddev_samp(column).over(w))


def rolling_columns(column: str, window: int, keys: list[str], order: str = "date") -> dict[str, Column]:
    return {
        f"{column}_rolling_mean": full_window_mean(column, window, keys, order),
        f"{column}_rolling_std": full_window_std(column, window, keys, order),
    }


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Weekday (Monday 0), month and year of the trading day, as longs."""
    return {
        "day_of_week": weekday_monday0(date_col).cast("long"),
        "month": F.month(date_col).cast("long"),
        "year": F.year(date_col).cast("long"),
    }


def daily_return(keys: list[str], order: str = "date", close: str = "close") -> Column:
    """``close / previous close - 1``; NULL on the first bar or after a zero close."""
    prev = F.lag(close, 1).over(series_window(keys, order))
    return safe_ratio(F.col(close), prev) - 1


def add_lag_features(df: DataFrame, keys: list[str], lag_days: int = LAG_DAYS, order: str = "date") -> DataFrame:
    """Close and volume of each of the ``lag_days`` previous bars (volume lags as double)."""
    cols = {**lag_columns("close", lag_days, keys, order, as_double=True),
            **lag_columns("volume", lag_days, keys, order, as_double=True)}
    return df.withColumns(cols)


def add_rolling_features(df: DataFrame, keys: list[str], window: int = ROLLING_WINDOW,
                         order: str = "date") -> DataFrame:
    """Full-window mean and sample deviation of close and volume."""
    return df.withColumns({**rolling_columns("close", window, keys, order),
                           **rolling_columns("volume", window, keys, order)})


def add_calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumns(calendar_columns(date_col))


def add_daily_return(df: DataFrame, keys: list[str], order: str = "date") -> DataFrame:
    return df.withColumn("daily_return", daily_return(keys, order))


def passes_close_gate(keys: list[str]) -> Column:
    """True on every row of a series with no missing close.

    One missing close withholds returns, indicators and publishing for the
    whole series.  Computed as a window over the series' own partitioning and
    order, so the gate shares the shuffle and the sort of the series windows.
    """
    whole = series_window(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ~F.max(is_missing("close")).over(whole)


def gate_missing_close(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep only series whose every close is present."""
    return df.withColumn("_gate", passes_close_gate(keys)).where("_gate").drop("_gate")


FEATURE_COLUMNS = (
    [f"close_lag_{i}" for i in range(1, LAG_DAYS + 1)] + ["close_rolling_mean", "close_rolling_std"]
    + [f"volume_lag_{i}" for i in range(1, LAG_DAYS + 1)] + ["volume_rolling_mean", "volume_rolling_std"]
    + ["day_of_week", "month", "year", "daily_return"]
)


def feature_columns(keys: list[str], order: str = "date") -> dict[str, Column]:
    """All 18 feature columns, in table order."""
    cols: dict[str, Column] = {}
    cols.update(lag_columns("close", LAG_DAYS, keys, order, as_double=True))
    cols.update(rolling_columns("close", ROLLING_WINDOW, keys, order))
    cols.update(lag_columns("volume", LAG_DAYS, keys, order, as_double=True))
    cols.update(rolling_columns("volume", ROLLING_WINDOW, keys, order))
    cols.update(calendar_columns("date"))
    cols["daily_return"] = daily_return(keys, order)
    return cols


def add_features(df: DataFrame, keys: list[str], order: str = "date") -> DataFrame:
    """The feature table: bars plus lags, rolling statistics, calendar and return."""
    return df.withColumns(feature_columns(keys, order))
