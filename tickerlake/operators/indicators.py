"""Technical indicators as window expressions over ordered bar series.

Definitions (rows t = 0, 1, ... within a series; EWM is the adjusted
exponential mean of :mod:`tickerlake.functions.ewm`; EMA(n) decays with
(n-1)/(n+1), SMMA(n) with (n-1)/n; SMA(n) is the mean of the non-NULL values
among up to n bars):

* ``low_14`` / ``high_14``: lowest low / highest high over up to 14 bars.
* ``macd = EMA(close,12) - EMA(close,26)``, ``macds = EMA(macd,9)``, ``macdh = macd - macds``.
* ``rsi_14 = 100 G / (G + L)`` with ``G, L = SMMA(max(+-d, 0), 14)`` of the close change d.
* ``boll = SMA(close,20)``, bands at +- 2 sample deviations of the same bars.
* ``close_30_sma``, ``close_60_sma``: SMA of close.
* ``cci_20 = (tp - m) / (0.015 mad)`` over the typical price, NULL on a flat window.
* ``stoch_k = 100 (close - low_14) / (high_14 - low_14)``, ``stoch_d = SMA(stoch_k, 3)``.
* ``dx`` from Wilder's directional movement, ``adx = EMA(dx,6)``, ``adxr = EMA(adx,6)``.
* ``wr_14 = -100 (high_14 - close) / (high_14 - low_14)``.
* ``ema_20 = EMA(close,20)``.

Columns are added one dependency level at a time (plain windows, then the
first exponential means, then the means of means), which keeps the plan to a
handful of sorts over a single exchange on the series key.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.config import DEFAULT_INDICATORS, INDICATOR_COLUMNS, INDICATOR_INPUT_COLUMNS, INDICATOR_OUTPUTS
from tickerlake.functions.ewm import common_block_size, ema, smma, with_ewm
from tickerlake.operators.features import series_window, trailing

log = logging.getLogger(__name__)

_T = "_t"
_BLK = "_blk"


def known_indicators(names: list[str] | None) -> tuple[list[str], list[str]]:
    """Split requested names into known ones (deduplicated, in order) and unknown ones.

    ``None`` means the default eleven.  Names match exactly.
    """
    if names is None:
        return list(DEFAULT_INDICATORS), []
    known, unknown = [], []
    for n in names:
        bucket = known if n in INDICATOR_OUTPUTS else unknown
        if n not in bucket:
            bucket.append(n)
    for n in unknown:
        log.warning("unknown indicator %r skipped", n)
    return known, unknown


def add_rolling_extremes(df: DataFrame, keys: list[str], order: str = "date") -> DataFrame:
    w = trailing(keys, 14, order)
    return df.withColumns({"low_14": F.min("low").over(w), "high_14": F.max("high").over(w)})


def _range_position(close: Column, low: Column, high: Column) -> Column:
    rng = high - low
    return F.when(rng != 0, (close - low) / rng)


def mean_deviation(values: Column, mean: Column) -> Column:
    """The mean distance of an array's values from ``mean``."""
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + F.abs(x - mean)) / F.size(values)


def _specs(want: set[str]) -> tuple[list, list, list]:
    """Exponential means of the three dependency levels for the requested names."""
    level1, level2, level3 = [], [], []
    if "macd" in want:
        level1 += [ema("close", "_ema12", 12), ema("close", "_ema26", 26)]
        level2.append(ema("macd", "macds", 9))
    if "ema_20" in want:
        level1.append(ema("close", "ema_20", 20))
    if "rsi_14" in want:
        level1 += [smma("_gain", "_g", 14), smma("_loss", "_l", 14)]
    if "adx" in want:
        level1 += [smma("_pdm", "_p", 14), smma("_mdm", "_n", 14)]
        level2.append(ema("dx", "adx", 6))
        level3.append(ema("adx", "adxr", 6))
    return level1, level2, level3


def add_indicators(
    df: DataFrame,
    keys: list[str],
    order: str = "date",
    names: list[str] | None = None,
    layout: bool = True,
) -> DataFrame:
    """Add ``low_14``, ``high_14`` and the requested indicators to bar series.

    ``df`` needs ``close`` (no NULLs), ``high`` and ``low``; if one of them is
    missing the input is returned unchanged (and the missing set is logged).
    With ``layout`` the result holds every indicator column of the indicator
    table, NULL for names not requested, so tables of runs with different
    requests share one schema.

    After numbering the rows, every window orders rows by ``(block, date)``
    (the same order as by date), so all levels of plain windows and
    exponential means run on one sort of each series.
    """
    missing = sorted(set(INDICATOR_INPUT_COLUMNS) - set(df.columns))
    if missing:
        log.error("indicators skipped: input lacks %s", missing)
        return df
    wanted, _ = known_indicators(names)
    want = set(wanted)
    levels = _specs(want)
    size = common_block_size([s.beta for level in levels for s in level])
    out = df.withColumn(_T, F.row_number().over(series_window(keys, order)) - 1)
    if size is not None:
        out = out.withColumn(_BLK, F.floor(F.col(_T) / size))
        ordering, block = [_BLK, order], (_BLK, size)
    else:
        ordering, block = [order], None

    def win() -> Window:
        return Window.partitionBy(*keys).orderBy(*ordering)

    def trail(rows: int) -> Window:
        return win().rowsBetween(-(rows - 1), Window.currentRow)

    # Level 0: plain windows over the series.
    w, w20 = win(), trail(20)
    base = {
        "_pc": F.lag("close", 1).over(w),
        "_ph": F.lag("high", 1).over(w),
        "_pl": F.lag("low", 1).over(w),
        "low_14": F.min("low").over(trail(14)),
        "high_14": F.max("high").over(trail(14)),
    }
    if "boll" in want:
        base["boll"] = F.avg("close").over(w20)
        base["_bsd"] = F.stddev_samp("close").over(w20)
    if "close_30_sma" in want:
        base["close_30_sma"] = F.avg("close").over(trail(30))
    if "close_60_sma" in want:
        base["close_60_sma"] = F.avg("close").over(trail(60))
    if "cci_20" in want:
        # The typical price is a plain column, so its window statistics join level 0.
        out = out.withColumn("_tp", (F.col("high") + F.col("low") + F.col("close")) / 3)
        base["_tpm"] = F.avg("_tp").over(w20)
        base["_tps"] = F.collect_list("_tp").over(w20)
        base["_tpmax"] = F.max("_tp").over(w20)
        base["_tpmin"] = F.min("_tp").over(w20)
    out = out.withColumns(base)

    level1: dict[str, Column] = {}
    if "cci_20" in want:
        # Taken at once, so that no later window carries the lists of prices along.
        flat = F.col("_tpmax") == F.col("_tpmin")
        level1["cci_20"] = F.when(F.col("_tp").isNotNull() & ~flat, (F.col("_tp") - F.col("_tpm")) / (
            0.015 * mean_deviation(F.col("_tps"), F.col("_tpm"))))
    d = F.coalesce(F.col("close") - F.col("_pc"), F.lit(0.0))
    if "rsi_14" in want:
        level1["_gain"] = F.greatest(d, F.lit(0.0))
        level1["_loss"] = F.greatest(-d, F.lit(0.0))
    if "adx" in want:
        u = F.col("high") - F.col("_ph")
        v = F.col("_pl") - F.col("low")
        undefined = u.isNull() | v.isNull()
        level1["_pdm"] = F.when(undefined, 0.0).when(u > F.greatest(v, F.lit(0.0)), u).otherwise(0.0)
        level1["_mdm"] = F.when(undefined, 0.0).when(v > F.greatest(u, F.lit(0.0)), v).otherwise(0.0)
    if "stoch_k" in want or "stoch_d" in want:
        level1["stoch_k"] = 100 * _range_position(F.col("close"), F.col("low_14"), F.col("high_14"))
    if "wr_14" in want:
        rng = F.col("high_14") - F.col("low_14")
        level1["wr_14"] = F.when(rng != 0, -100 * (F.col("high_14") - F.col("close")) / rng)
    if "boll" in want:
        level1["boll_ub"] = F.col("boll") + 2 * F.col("_bsd")
        level1["boll_lb"] = F.col("boll") - 2 * F.col("_bsd")
    if level1:
        out = out.withColumns(level1)

    first, second, third = levels
    stoch_d = {"stoch_d": F.avg("stoch_k").over(trail(3))} if "stoch_d" in want else {}
    if first:
        out = with_ewm(out, first, keys, [order], _T, block, along=stoch_d)
    elif stoch_d:
        out = out.withColumns(stoch_d)

    level2: dict[str, Column] = {}
    if "macd" in want:
        level2["macd"] = F.col("_ema12") - F.col("_ema26")
    if "rsi_14" in want:
        gl = F.col("_g") + F.col("_l")
        level2["rsi_14"] = F.when(gl != 0, 100 * F.col("_g") / gl)
    if "adx" in want:
        pn = F.col("_p") + F.col("_n")
        level2["dx"] = F.when(pn != 0, 100 * F.abs(F.col("_p") - F.col("_n")) / pn).otherwise(0.0)
    if level2:
        out = out.withColumns(level2)
    if second:
        out = with_ewm(out, second, keys, [order], _T, block)
    if "macd" in want:
        out = out.withColumn("macdh", F.col("macd") - F.col("macds"))
    if third:
        out = with_ewm(out, third, keys, [order], _T, block)

    produced = {c for n in wanted for c in INDICATOR_OUTPUTS[n]}
    temp = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    out = out.drop(*temp)
    if layout:
        out = out.withColumns({c: F.lit(None).cast("double") for c in INDICATOR_COLUMNS if c not in produced})
        rest = [c for c in df.columns]
        out = out.select(*rest, "low_14", "high_14", *INDICATOR_COLUMNS)
    else:
        drop = [c for c in ("stoch_k",) if c not in produced and c in out.columns]
        out = out.drop(*drop)
    return out

