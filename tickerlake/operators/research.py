"""Do indicators, past winners and forecasts tell anything about later prices?

All inputs are split-adjusted, and nothing is decided with later prices.
Winners of a month are found from counts of equal values, so no task sorts a
whole market for them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.models import FEATURES, VOLATILITY_FEATURES, materialize, with_features, with_volatility_features
from tickerlake.operators.positions import value_positions
from tickerlake.session import ship_by_value

# Ranks are taken in Python workers, which need no installed copy of this package.
ship_by_value(__name__)

#: Indicators that compare across symbols.
COMPARABLE = ["daily_return", "rsi_14", "cci_20", "stoch_k", "stoch_d", "dx", "adx", "adxr"]
MIN_SYMBOLS = 5


def _rank_correlations(day: pd.DataFrame) -> pd.DataFrame:
    """Spearman's correlation of each indicator with the target over one day's symbols."""
    found = []
    for name in COMPARABLE:
        ranks = day[[name, "target"]].dropna().rank().to_numpy()
        if len(ranks) >= MIN_SYMBOLS:
            x, y = (ranks - ranks.mean(axis=0)).T
            size = np.sqrt(x @ x) * np.sqrt(y @ y)
            if size > 0:
                found.append((name, day["year"].iloc[0], x @ y / size))
    return pd.DataFrame(found, columns=["indicator", "year", "ic"])


def predictive_power(ind: DataFrame) -> DataFrame:
    """Per indicator and year: the mean and deviation of its daily rank correlation with the next bar's return.

    Equal values, after rounding to six decimals, share their mean rank.  A
    day's symbols are ranked in one task, by all indicators at once: nine
    numbers a symbol, which move only once.
    """
    millionths = lambda c: F.rint(c * 1e6)
    rows = ind.withColumn("target", F.lead("daily_return").over(Window.partitionBy("symbol").orderBy("date"))) \
        .where(F.col("target").isNotNull())
    ic = rows.select("date", F.year("date").cast("long").alias("year"), millionths(F.col("target")).alias("target"),
                     *[millionths(F.col(name)).alias(name) for name in COMPARABLE]) \
        .groupBy("date").applyInPandas(_rank_correlations, "indicator string, year long, ic double")
    return ic.groupBy("indicator", "year").agg(F.count("ic").alias("n_days"), F.avg("ic").alias("mean_ic"),
                                               F.stddev_samp("ic").alias("stddev_ic"))


def momentum_portfolio(adjusted: DataFrame, tickers: DataFrame, share: int = 5, look_back: int = 12) -> DataFrame:
    """Per exchange and month, hold the ``share``-th part of its symbols that rose most over the past year.

    ``adjusted`` has symbol, date and adj_close.  A symbol counts if it has
    closes above 0 in the last month and ``look_back`` months before that; one
    without bars in the month that it is held returns 0.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    closes = materialize(adjusted.join(tickers.select("symbol", "exchange"), "symbol").groupBy(
        "exchange", "symbol", month.alias("month")).agg(F.max_by("adj_close", "date").alias("v")))
    later = lambda months, name: closes.where("v > 0").select(
        "exchange", "symbol", (F.col("month") + months).alias("month"), F.col("v").alias(name))
    key = ["exchange", "symbol", "month"]
    traded = closes.select("exchange", "month").distinct()
    eligible = materialize(later(1, "last").join(later(look_back + 1, "before"), key).join(traded, ["exchange", "month"]).select(
        *key, "last", (F.col("last") / F.col("before")).alias("momentum")))
    group = ["exchange", "month"]
    # Growth from 0 to infinity lies between -1 and 1.
    places = value_positions(eligible, group, "momentum", place=(F.col("momentum") - 1) / (F.col("momentum") + 1)).select(
        *group, "momentum", "total", F.ceil(F.col("total") / share).alias("n_held"), (F.col("total") - F.col("below") - F.col("n")).alias("above"))
    among_equals = F.row_number().over(Window.partitionBy(*group, "momentum").orderBy("symbol"))
    held = eligible.join(places.where("above < n_held"), [*group, "momentum"]).withColumn("place", F.col("above") + among_equals) \
        .where("place <= n_held")
    returns = held.join(closes, key, "left").groupBy(*group).agg(
        F.max("total").alias("n_eligible"), F.max("n_held").alias("n_held"),
        F.avg(F.coalesce(F.col("v") / F.col("last") - 1, F.lit(0.0))).alias("portfolio_return"))
    so_far = Window.partitionBy("exchange").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return returns.select("exchange", F.floor(F.col("month") / 12).cast("long").alias("year"), (F.col("month") % 12 + 1).cast("long").alias("month"),
                          "n_eligible", "n_held", "portfolio_return", F.product(1 + F.col("portfolio_return")).over(so_far).alias("equity"))


def _ridge(gram: np.ndarray, penalty: float = 1e-3) -> tuple[list[float], float]:
    """Weights of a least-squares fit of standardised features, and its error variance, from the sums of products of (1, features, label)."""
    n = gram[0, 0]
    if not n:
        return [0.0] * (len(gram) - 1), 0.0
    mean = gram[0, 1:] / n
    cov = gram[1:, 1:] / n - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(cov), 1e-24))
    corr = cov / np.outer(scale, scale)
    slope = np.linalg.lstsq(corr[:-1, :-1] + penalty * np.eye(len(corr) - 1), corr[:-1, -1], rcond=None)[0]
    error = (1 - 2 * slope @ corr[:-1, -1] + slope @ corr[:-1, :-1] @ slope) * scale[-1] ** 2
    w = slope * scale[-1] / scale[:-1]
    return [float(mean[-1] - w @ mean[:-1]), *w.tolist()], max(0.0, float(error))


def walk_forward(rows: DataFrame, features: list[str], label: str, known: str, first: str) -> DataFrame:
    """Add the columns ``fit`` and ``error`` to rows from the date ``first`` on: a linear forecast and its error variance.

    Each month has a model of its own, learned from all rows whose label was
    ``known`` before the month began.  The sums that a fit needs are taken in one
    pass over the rows, by month; adding them up gives every month's model.
    """
    x = [F.lit(1.0), *[F.col(c) for c in features], F.col(label)]
    month = lambda date: F.trunc(date, "month")
    sums = rows.where(F.col(label).isNotNull() & F.col(known).isNotNull()).groupBy(month(F.col(known)).alias("month")).agg(
        F.array(*[F.sum(a * b) for i, a in enumerate(x) for b in x[:i + 1]]).alias("sums")).collect()
    scored = rows.where(F.col("date") >= F.lit(first).cast("date")).withColumn("month", month(F.col("date")))
    models = []
    for r in scored.select("month").distinct().collect():
        gram = np.zeros((len(x), len(x)))
        gram[np.tril_indices(len(x))] = sum((np.array(s.sums) for s in sums if s.month < r.month), np.zeros(len(x) * (len(x) + 1) // 2))
        models.append((r.month, *_ridge(gram + np.tril(gram, -1).T)))
    models = rows.sparkSession.createDataFrame(models, "month date, weights array<double>, error double")
    fit = sum((F.col("weights")[i] * c for i, c in enumerate(x[:-1])), F.lit(0.0))
    # One row a month.
    return scored.join(F.broadcast(models), "month").withColumn("fit", fit).drop("weights", "month")


def forecast_backtest(ind: DataFrame, first: str = "2026-01-01", horizon: int = 21) -> DataFrame:
    """By month from ``first`` on, the errors of the next-day return and the volatility forecast and of simple baselines.

    The baselines are a return of 0 and the volatility of the last ``horizon`` bars.
    """
    bars = Window.partitionBy("symbol").orderBy("date")
    returns = materialize(with_features(ind).select("date", *FEATURES, F.lead("daily_return").over(bars).alias("target"),
                                                    F.lead("date").over(bars).alias("known")))
    by_return = walk_forward(returns, FEATURES, "target", "known", first).select(
        F.lit("return").alias("forecast"), "date", "target", F.col("fit").alias("value"), F.lit(0.0).alias("baseline"))
    vol = with_volatility_features(ind, horizon)
    full = F.count("daily_return").over(bars.rowsBetween(1 - horizon, 0)) == horizon
    vol = materialize(vol.select("date", *VOLATILITY_FEATURES, F.col("_future_vol").alias("target"), F.when(full, F.col("_vol21")).alias("recent"),
                                 F.when(F.col("_future_vol") > 0, F.log("_future_vol")).alias("label"), F.lead("date", horizon).over(bars).alias("known")))
    # The mean of a log-normal value, not its median.
    by_vol = walk_forward(vol, VOLATILITY_FEATURES, "label", "known", first).where(F.col("recent").isNotNull()).select(
        F.lit("volatility").alias("forecast"), "date", "target", F.exp(F.col("fit") + F.col("error") / 2).alias("value"), F.col("recent").alias("baseline"))
    rmse = lambda c: F.sqrt(F.avg((F.col(c) - F.col("target")) * (F.col(c) - F.col("target"))))
    return by_return.union(by_vol).where(F.col("target").isNotNull()).groupBy(
        "forecast", F.year("date").cast("long").alias("year"), F.month("date").cast("long").alias("month")).agg(
        F.count(F.lit(1)).alias("n_bars"), rmse("value").alias("rmse"), rmse("baseline").alias("baseline_rmse"))
