"""Learning on the indicator table with Spark ML: clustering, classification
and forecasts.

Features are built from one bar's own columns (nothing from later bars), made
scale-free (ratios to the price or oscillators in [0, 100]) so that symbols of
very different prices share one model.  Training and scoring are Spark ML
pipelines, distributed over the rows.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import safe_ratio
from tickerlake.session import shared_dir

def _w() -> Window:
    """A symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("date")



def bar_features(ind: DataFrame) -> dict[str, Column]:
    """Scale-free features of one indicator-table row (NULL becomes 0 after centring)."""
    close = F.col("close")
    return {
        "f_return": F.col("daily_return"),
        "f_rsi": F.col("rsi_14") / 100 - 0.5,
        "f_stoch": F.col("stoch_k") / 100 - 0.5,
        "f_macdh": safe_ratio(F.col("macdh"), close),
        "f_macd": safe_ratio(F.col("macd"), close),
        "f_boll": safe_ratio(close - F.col("boll"), F.col("boll_ub") - F.col("boll_lb")),
        "f_adx": F.col("adx") / 100,
        "f_trend": safe_ratio(close, F.col("close_30_sma")) - 1,
        "f_cross": safe_ratio(F.col("close_30_sma"), F.col("close_60_sma")) - 1,
        "f_ema": safe_ratio(close, F.col("ema_20")) - 1,
        "f_vol": safe_ratio(F.col("close_rolling_std"), close),
        "f_volume": safe_ratio(F.col("volume").cast("double"), F.col("volume_rolling_mean")) - 1,
        "f_cci": F.col("cci_20") / 100,
    }


FEATURES = [
    "f_return", "f_rsi", "f_stoch", "f_macdh", "f_macd", "f_boll", "f_adx", "f_trend", "f_cross",
    "f_ema", "f_vol", "f_volume", "f_cci",
]


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint model inputs once: fitting scans its input several times.

    Callers select the columns that they read later, as Spark computes and stores all others too.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_features(ind: DataFrame) -> DataFrame:
    feats = bar_features(ind)
    return ind.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in feats.items()})


def _assembler(columns: list[str]) -> list:
    return [VectorAssembler(inputCols=columns, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)]


def next_day_direction(ind: DataFrame, split_date: str = "2026-01-01", reg: float = 0.05) -> DataFrame:
    """Probability that the next close is higher, trained before ``split_date``, scored from it on."""
    nxt = F.lead("close").over(_w())
    rows = with_features(ind).withColumn("label", F.when(nxt.isNotNull(), (nxt > F.col("close")).cast("int")))
    rows = materialize(rows.where(F.col("label").isNotNull()).select("symbol", "date", "label", *FEATURES))
    train = rows.where(F.col("date") < F.lit(split_date).cast("date"))
    test = rows.where(F.col("date") >= F.lit(split_date).cast("date"))
    if train.isEmpty():
        return rows.limit(0).select("symbol", "date", F.lit(None).cast("double").alias("prob_up"),
                                    F.col("label").cast("int").alias("label"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=50)
    model = Pipeline(stages=_assembler(FEATURES) + [lr]).fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(test)
    return scored.select("symbol", "date", vector_to_array("probability")[1].alias("prob_up"),
                         F.col("label").cast("int").alias("label"))


def next_day_return_forecast(ind: DataFrame, reg: float = 0.1) -> DataFrame:
    """Linear forecast of each symbol's next daily return, made on its latest bar.

    Trained on every bar that has a next bar; returns one row per symbol with
    the forecast and the model's in-sample mean absolute error.
    """
    nxt = F.lead("daily_return").over(_w())
    rows = materialize(with_features(ind).withColumn("label", nxt).select("symbol", "date", "label", *FEATURES))
    train = rows.where(F.col("label").isNotNull())
    if train.isEmpty():
        return rows.limit(0).select("symbol", "date", F.lit(None).cast("double").alias("forecast_return"),
                                    F.lit(None).cast("double").alias("train_mae"))
    lin = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0)
    model = Pipeline(stages=_assembler(FEATURES) + [lin]).fit(train)
    mae = model.stages[-1].summary.meanAbsoluteError
    latest = rows.withColumn("_last", F.max("date").over(Window.partitionBy("symbol"))).where(
        F.col("date") == F.col("_last"))
    return model.transform(latest).select(
        "symbol", "date", F.col("prediction").alias("forecast_return"), F.lit(mae).alias("train_mae"))


VOLATILITY_FEATURES = ["v_level", "v_10", "v_21", "v_63"]


def with_volatility_features(ind: DataFrame, horizon: int) -> DataFrame:
    """Add the return volatility of the next ``horizon`` bars, if all exist, that of the last 21, and the model's features.

    Features are logs of mean absolute returns, which a single jump moves less
    than a deviation: over the symbol's history, and over the last bars as a
    share of that, from a tenth on so that suspensions don't rule the fit.
    """
    r, so_far = F.col("daily_return"), _w().rowsBetween(Window.unboundedPreceding, 0)
    future, past = _w().rowsBetween(1, horizon), {n: _w().rowsBetween(1 - n, 0) for n in (10, 21, 63)}
    rows = ind.withColumns({
        "_future_vol": F.when(F.count(r).over(future) == horizon, F.stddev_samp(r).over(future)),
        "_vol21": F.stddev_samp(r).over(past[21]),
        "_all": F.avg(F.abs(r)).over(so_far),
        **{f"_last{n}": F.avg(F.abs(r)).over(w) for n, w in past.items()},
    })
    level = F.greatest(F.col("_all"), F.lit(1e-6))
    shares = {f"v_{n}": F.log(F.greatest(F.col(f"_last{n}") / level, F.lit(0.1))) for n in past}
    return rows.withColumns({"v_level": F.log(level)} | shares).fillna(0.0, VOLATILITY_FEATURES)


def volatility_forecast(ind: DataFrame, horizon: int = 21, reg: float = 0.01) -> DataFrame:
    """Forecast of the daily-return volatility over the next ``horizon`` bars.

    A linear model of log realized volatility on the size of past returns, made
    on every symbol's latest bar and returned with the current realized volatility.
    """
    rows = materialize(with_volatility_features(ind, horizon).select("symbol", "date", "_future_vol", "_vol21", *VOLATILITY_FEATURES))
    train = rows.where(F.col("_future_vol") > 0).withColumn("label", F.log("_future_vol"))
    if train.isEmpty():
        none = F.lit(None).cast("double")
        return rows.limit(0).select("symbol", "date", F.col("_vol21").alias("realized_vol_21"),
                                    none.alias("forecast_vol"), none.alias("forecast_vol_annual"))
    lin = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0)
    model = Pipeline(stages=_assembler(VOLATILITY_FEATURES) + [lin]).fit(train)
    latest = rows.withColumn("_last", F.max("date").over(Window.partitionBy("symbol"))).where(
        F.col("date") == F.col("_last"))
    return model.transform(latest).select(
        "symbol", "date", F.col("_vol21").alias("realized_vol_21"),
        F.exp("prediction").alias("forecast_vol"),
        (F.exp("prediction") * math.sqrt(252)).alias("forecast_vol_annual"))


def _nearest(point: list[Column], centers: list[list[float]]) -> Column:
    """Index of the nearest center (ties: lower index), computed per row from literal centers."""
    dists = [sum((p - F.lit(c)) * (p - F.lit(c)) for p, c in zip(point, center)) for center in centers]
    best, idx = dists[0], F.lit(0)
    for i, d in enumerate(dists[1:], start=1):
        idx = F.when(d < best, F.lit(i)).otherwise(idx)
        best = F.least(best, d)
    return idx


def _own_distance(point: list[Column], centers: list[list[float]]) -> Column:
    """Squared distance of each row to the center of its own ``cluster``."""
    dist = None
    for i, center in enumerate(centers):
        d = sum((p - F.lit(c)) * (p - F.lit(c)) for p, c in zip(point, center))
        dist = F.when(F.col("cluster") == i, d) if dist is None else dist.when(F.col("cluster") == i, d)
    return dist


def kmeans_fixed_point(points: DataFrame, cols: list[str], k: int, seed: int = 7) -> DataFrame:
    """k-means clusters that are an exact fixed point of Lloyd's iteration.

    Spark ML's k-means|| gives the start; exact Lloyd rounds then run until no
    point changes cluster, so every point sits with its nearest center (ties:
    lower cluster) and every center is the mean of its members.  Centers are at
    most ``k`` rows, so each round carries them to the executors as literals.
    An emptied cluster is re-seeded with the point farthest from its center.
    """
    shared_dir(points.sparkSession)
    pts = points.checkpoint(eager=True)
    k = min(k, pts.count())
    if k == 0:
        return pts.withColumn("cluster", F.lit(0))
    assembled = VectorAssembler(inputCols=cols, outputCol="_v").transform(pts)
    model = KMeans(featuresCol="_v", k=k, seed=seed, maxIter=50).fit(assembled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    p = [F.col(c) for c in cols]
    while True:
        assigned = pts.withColumn("cluster", _nearest(p, centers))
        rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        stats = {r["cluster"]: [float(r[c]) for c in cols] for r in rows}
        if len(stats) < len(centers):
            far = assigned.select(F.max_by(F.array(*p), _own_distance(p, centers))).first()[0]
            empty = min(set(range(len(centers))) - set(stats))
            centers = [stats.get(i, centers[i]) for i in range(len(centers))]
            centers[empty] = [float(v) for v in far]
            continue
        new_centers = [stats[i] for i in range(len(centers))]
        moved = assigned.where(_nearest(p, new_centers) != F.col("cluster")).count()
        centers = new_centers
        if moved == 0:
            return assigned


def kmeans_symbol_clusters(returns: DataFrame, k: int = 8, min_returns: int = 250) -> DataFrame:
    """Cluster symbols by the mean and volatility of their daily returns (standardized)."""
    r = returns.where(F.col("daily_return").isNotNull())
    pts = r.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"), F.avg("daily_return").alias("mean_return"),
                                  F.stddev_samp("daily_return").alias("volatility")).where(
        F.col("_n") >= min_returns)
    g = pts.agg(F.avg("mean_return").alias("m1"), F.stddev_samp("mean_return").alias("s1"),
                F.avg("volatility").alias("m2"), F.stddev_samp("volatility").alias("s2")).first()

    def standard(col: str, mean, std) -> Column:
        if mean is None or not std:
            return F.lit(0.0)
        return (F.col(col) - F.lit(mean)) / F.lit(std)

    pts = pts.withColumns({"_x": standard("mean_return", g["m1"], g["s1"]),
                           "_y": standard("volatility", g["m2"], g["s2"])})
    out = kmeans_fixed_point(pts, ["_x", "_y"], k)
    return out.select("symbol", F.col("cluster").cast("int").alias("cluster"), "mean_return", "volatility")
