"""Co-movement of symbols: rolling beta to the index, pairwise return
correlation, and groups of symbols that move together.

Pairwise correlation needs every pair of symbols on an exchange, so its cost
is inherently (symbols^2 x days).  Rather than joining returns day by day into
one row per pair and day, each symbol's returns are packed into one row, and
symbols are hashed into blocks of about ``block_size``; each task receives two
blocks' series and computes all their pairwise sums, tile by tile, with a handful
of matrix products (numpy inside the task).  Spark distributes the block pairs, no task
holds more than two blocks of series, and a series travels once for each block
of its exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import shared_dir, ship_by_value

# The per-block function runs in Python workers; ship it with the task so
# executors need no installed copy of this package.
ship_by_value(__name__)


def rolling_beta_to_index(returns: DataFrame, index_returns: DataFrame, window: int = 60) -> DataFrame:
    """Beta and correlation of each symbol's daily returns to the index over ``window`` paired days.

    ``index_returns`` is the index's own (symbol, date, daily_return) series.
    It holds at most one row per calendar day, a size bounded by the time span
    rather than by the data, so it is broadcast to the symbols.  Window
    moments come from running sums differenced ``window`` pairs apart, so each
    row costs O(1) instead of re-aggregating its whole frame.
    """
    idx = index_returns.where(F.col("daily_return").isNotNull()).select(
        "date", F.col("daily_return").alias("_ri"))
    index_symbols = index_returns.select("symbol").distinct()
    r = returns.where(F.col("daily_return").isNotNull()).join(index_symbols, "symbol", "left_anti")
    pairs = r.select("symbol", "date", F.col("daily_return").alias("_rs")).join(F.broadcast(idx), "date")
    ordered = Window.partitionBy("symbol").orderBy("date")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    x, y = F.col("_rs"), F.col("_ri")
    sums = {"_n": F.row_number().over(ordered), "_sx": F.sum(x).over(running), "_sy": F.sum(y).over(running),
            "_sxx": F.sum(x * x).over(running), "_syy": F.sum(y * y).over(running),
            "_sxy": F.sum(x * y).over(running)}
    pairs = pairs.withColumns(sums)
    moments = {k: F.col(k) - F.coalesce(F.lag(k, window).over(ordered), F.lit(0.0))
               for k in ["_sx", "_sy", "_sxx", "_syy", "_sxy"]}
    pairs = pairs.withColumns({f"{k}w": v for k, v in moments.items()})
    n = float(window)
    cov = (F.col("_sxyw") - F.col("_sxw") * F.col("_syw") / n) / (n - 1)
    var_s = (F.col("_sxxw") - F.col("_sxw") * F.col("_sxw") / n) / (n - 1)
    var_i = (F.col("_syyw") - F.col("_syw") * F.col("_syw") / n) / (n - 1)
    # A constant window can leave a rounding residue instead of an exact zero.
    flat_i = var_i <= 1e-12 * F.col("_syyw") / n
    flat_s = var_s <= 1e-12 * F.col("_sxxw") / n
    full = (F.col("_n") >= window) & ~flat_i
    beta = F.when(full & ~flat_s, cov / var_i)
    corr = F.when(full & ~flat_s, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_s * var_i))))
    return pairs.select("symbol", "date", beta.alias("beta"), corr.alias("corr"))


_PAIR_SCHEMA = "exchange string, symbol_a string, symbol_b string, n_dates long, corr double"


# Symbols of either block whose matrices are held at once.
TILE = 512


def _returns_matrix(series: pd.DataFrame, first_day: int, n_days: int) -> np.ndarray:
    """One column of returns per row of ``series``, NaN on the days without one."""
    out = np.full((len(series), n_days), np.nan)
    for row, gaps, values in zip(out, series["days"], series["returns"]):
        row[np.cumsum(gaps) - first_day] = values
    return out.T


def _block_pairs(pdf: pd.DataFrame, min_dates: int) -> Iterator[pd.DataFrame]:
    """Every pair of symbols of two blocks (or of one), by tiles of both, after a frame without rows."""
    yield pd.DataFrame({"exchange": [], "symbol_a": [], "symbol_b": [], "n_dates": np.empty(0, "int64"), "corr": []})
    diagonal = bool(pdf["_ba"].iloc[0] == pdf["_bb"].iloc[0])
    a, b = pdf[pdf["_blk"] == pdf["_ba"]], pdf[pdf["_blk"] == pdf["_bb"]]
    first_day = min(int(gaps[0]) for gaps in pdf["days"])
    n_days = max(int(np.sum(gaps)) for gaps in pdf["days"]) - first_day + 1
    for i in range(0, len(a), TILE):
        tile = a.iloc[i:i + TILE]
        matrix = _returns_matrix(tile, first_day, n_days)
        for j in range(i if diagonal else 0, len(b), TILE):
            same = diagonal and i == j
            other = tile if same else b.iloc[j:j + TILE]
            yield _tile_pairs(tile, matrix, other, matrix if same else _returns_matrix(other, first_day, n_days), same,
                              min_dates)


def _tile_pairs(a: pd.DataFrame, xa: np.ndarray, b: pd.DataFrame, xb: np.ndarray, same: bool,
                min_dates: int) -> pd.DataFrame:
    # Days on which one side has no return at all add nothing to any pair.
    shared = ~np.isnan(xa).all(axis=1) & ~np.isnan(xb).all(axis=1)
    xa, xb = xa[shared], xb[shared]
    ma, mb = ~np.isnan(xa), ~np.isnan(xb)
    xa, xb = np.where(ma, xa, 0.0), np.where(mb, xb, 0.0)
    fa, fb = ma.astype(float), mb.astype(float)
    n = fa.T @ fb
    sa, sb = xa.T @ fb, fa.T @ xb
    saa, sbb, sab = (xa * xa).T @ fb, fa.T @ (xb * xb), xa.T @ xb
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sab - sa * sb / n
        va = saa - sa * sa / n
        vb = sbb - sb * sb / n
        corr = cov / np.sqrt(va * vb)
    flat = (va <= 1e-14 * saa) | (vb <= 1e-14 * sbb)
    corr = np.where(flat, np.nan, np.clip(corr, -1.0, 1.0))
    ia, ib = np.nonzero(n >= min_dates)
    names_a, names_b = a["symbol"].to_numpy()[ia], b["symbol"].to_numpy()[ib]
    if same:
        keep = names_a < names_b
    else:
        keep = names_a != names_b
    first = np.where(names_a < names_b, names_a, names_b)
    second = np.where(names_a < names_b, names_b, names_a)
    return pd.DataFrame({
        "exchange": a["exchange"].iloc[0],
        "symbol_a": first[keep],
        "symbol_b": second[keep],
        "n_dates": n[ia, ib].astype("int64")[keep],
        "corr": corr[ia, ib][keep],
    })


def series_by_block_pair(returns: DataFrame, tickers: DataFrame, block_size: int) -> DataFrame:
    """Each listed symbol's packed returns, once for every pair of blocks (``_ba``, ``_bb``) that its own is part of.

    ``days`` holds the first day's number and then the steps to the next days,
    which compress to little where the numbers themselves would not.
    """
    listed = tickers.select("symbol", "exchange").distinct()
    # Blocks by hash of the symbol: no ordering of an exchange's symbols is
    # needed, so no single task ever sees them all.
    nblocks = listed.groupBy("exchange").agg(F.ceil(F.count(F.lit(1)) / block_size).cast("int").alias("_nb"))
    # A symbol has at most one return per calendar day.
    series = returns.where(F.col("daily_return").isNotNull()).groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_return"))).alias("_s"))
    days = F.col("_s.day")
    gaps = F.zip_with(days, F.concat(F.array(F.lit(0)), F.slice(days, 1, F.size(days) - 1)), lambda day, last: day - last)
    blocks = series.join(listed.join(nblocks, "exchange"), "symbol").select(
        "exchange", "symbol", gaps.alias("days"), F.col("_s.daily_return").alias("returns"),
        F.pmod(F.xxhash64("symbol"), F.col("_nb")).cast("int").alias("_blk"), "_nb")
    # Each series meets every block of its exchange, its own included.
    return blocks.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).select(
        "exchange", F.least("_blk", "_other").alias("_ba"), F.greatest("_blk", "_other").alias("_bb"), "_blk",
        "symbol", "days", "returns")


def return_correlation_pairs(returns: DataFrame, tickers: DataFrame, min_dates: int = 250,
                             block_size: int = 2_048) -> DataFrame:
    """Pearson correlation of daily returns for every pair of symbols on one exchange.

    Pairs (a < b in byte order) need ``min_dates`` dates where both returns
    exist; the correlation is NULL when either series is constant there.
    """
    return series_by_block_pair(returns, tickers, block_size).groupBy("exchange", "_ba", "_bb").applyInPandas(
        lambda pdf: pd.concat(_block_pairs(pdf, min_dates), ignore_index=True), _PAIR_SCHEMA)


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """(v, least): each edge's larger end with the smallest vertex it is joined to."""
    return edges.groupBy(F.col("high").alias("v")).agg(F.min("low").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex reachable from it.

    Every edge of the undirected list ``(src, dst)`` hangs its larger end under
    its smaller one.  A round first moves each vertex from its smaller
    neighbours to the smallest neighbour of those, then ties the smaller
    neighbours of each vertex to the smallest among them.  Connections stay,
    paths halve, and the number of edges never grows, so that a chain takes a
    number of rounds in the order of its length's logarithm.  Rounds end when
    every vertex hangs directly under a vertex that hangs under none.  Each
    round's edges are checkpointed to the shared folder to keep the plan short.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct().checkpoint(eager=True)
    while True:
        least = _smallest_neighbour(edges)
        unfinished = edges.join(least, F.col("high") == F.col("v")).where(F.col("low") != F.col("least")).select("low") \
            .unionByName(edges.join(least, F.col("low") == F.col("v"), "left_semi").select("low"))
        if unfinished.isEmpty():
            break
        raised = edges.join(least, F.col("low") == F.col("v"), "left").select(
            "high", F.coalesce("least", "low").alias("low")).distinct().checkpoint(eager=True)
        least = _smallest_neighbour(raised)
        siblings = raised.join(least, F.col("high") == F.col("v")).where(F.col("low") != F.col("least")).select(
            F.col("low").alias("high"), F.col("least").alias("low"))
        edges = least.select(F.col("v").alias("high"), F.col("least").alias("low")).unionByName(siblings) \
            .distinct().checkpoint(eager=True)
    return edges.select(F.col("high").alias("v"), F.col("low").alias("label")).unionByName(
        edges.select(F.col("low").alias("v"), F.col("low").alias("label")).distinct())


def correlation_components(pairs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups of symbols linked by pairs with correlation at or above ``threshold``."""
    edges = pairs.where(F.col("corr") >= threshold).select(F.col("symbol_a").alias("src"),
                                                            F.col("symbol_b").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("v").alias("symbol"), F.col("label").alias("component"),
                                              "size")
