"""Indicators for the periods that their names carry, such as ``rsi_6`` or ``close_200_sma``.

``rsi_N``, ``close_N_sma``, ``cci_N``, ``wr_N`` and ``ema_N`` (N from 2) are the
indicators of :mod:`tickerlake.operators.indicators` with N in every window and
weight.  ``adx_wilder`` smooths DX as Wilder did, by a moving average over 14 bars
of decay 13/14, where ``adx`` takes an exponential mean of span 6.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.ewm import ema, smma, with_ewm
from tickerlake.operators.features import series_window, trailing
from tickerlake.operators.indicators import add_indicators, mean_deviation

log = logging.getLogger(__name__)

_NAME = re.compile(r"(rsi|cci|wr|ema)_([1-9]\d*)|(close)_([1-9]\d*)_sma")


def parse_names(names: list[str]) -> dict[str, tuple[str, int]]:
    """Kind and period of each known name, once and in order; each unknown name is logged once."""
    found: dict[str, tuple[str, int]] = {}
    for name in dict.fromkeys(names):
        match = _NAME.fullmatch(name)
        if name == "adx_wilder":
            found[name] = (name, 14)
        elif match and int(match[2] or match[4]) >= 2:
            found[name] = (match[1] or "sma", int(match[2] or match[4]))
        else:
            log.warning("unknown indicator %r skipped", name)
    return found


def add_indicators_by_period(df: DataFrame, keys: list[str], names: list[str], order: str = "date") -> DataFrame:
    """Add one column for each known name to bar series without NULL closes."""
    wanted = parse_names(names)
    kinds = {kind for kind, _ in wanted.values()}
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    out = df
    if "adx_wilder" in kinds:
        out = add_indicators(out, keys, order, ["adx"], layout=False).select(*df.columns, F.col("dx").alias("_dx"))
    change = F.coalesce(close - F.lag("close", 1).over(series_window(keys, order)), F.lit(0.0))
    out = out.withColumns({"_t": F.row_number().over(series_window(keys, order)) - 1, "_change": change,
                           "_tp": (high + low + close) / 3})
    out = out.withColumns({"_gain": F.greatest("_change", F.lit(0.0)), "_loss": F.greatest(-F.col("_change"), F.lit(0.0))})
    windows, prices, means, last = {}, {}, [], {}
    for name, (kind, n) in wanted.items():
        w = trailing(keys, n, order)
        if kind == "sma":
            windows[name] = F.avg("close").over(w)
        elif kind == "wr":
            windows |= {f"_top_{n}": F.max("high").over(w), f"_bottom_{n}": F.min("low").over(w)}
            spread = F.col(f"_top_{n}") - F.col(f"_bottom_{n}")
            prices[name] = F.when(spread != 0, -100 * (F.col(f"_top_{n}") - close) / spread)
        elif kind == "cci":
            windows |= {f"_mean_{n}": F.avg("_tp").over(w), f"_all_{n}": F.collect_list("_tp").over(w)}
            mean, near = F.col(f"_mean_{n}"), F.col(f"_all_{n}")
            prices[name] = F.when(F.col("_tp").isNotNull() & (F.array_max(near) != F.array_min(near)),
                                  (F.col("_tp") - mean) / (0.015 * mean_deviation(near, mean)))
        elif kind == "ema":
            means.append(ema("close", name, n))
        elif kind == "rsi":
            means += [smma("_gain", f"_up_{n}", n), smma("_loss", f"_down_{n}", n)]
            moved = F.col(f"_up_{n}") + F.col(f"_down_{n}")
            last[name] = F.when(moved != 0, 100 * F.col(f"_up_{n}") / moved)
        else:
            means.append(smma("_dx", name, n))
    out = out.withColumns(windows) if windows else out
    # What comes from prices alone is done before the means, whose windows then carry no lists of prices.
    out = (out.withColumns(prices) if prices else out).drop(*windows.keys() - wanted.keys())
    out = with_ewm(out, means, keys, [order], "_t") if means else out
    return (out.withColumns(last) if last else out).select(*df.columns, *wanted)
