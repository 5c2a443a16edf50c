"""Trading signals and cross-sectional views over the indicator table.

Per-symbol signals (crossovers, breakouts, spikes, zones, a backtest) are
windows over the symbol's own bars.  Cross-sectional views (ranks, breadth,
top movers) compare symbols on the same day; top-k uses ``row_number() <= k``,
which Spark evaluates with a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import safe_ratio
from tickerlake.operators.positions import value_positions

def _w() -> Window:
    """A symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("date")



# Differences smaller than this share of the price are rounding noise, not a
# side: on a suspended stretch two averages of one repeated price may differ in
# their last bits, and that must not count as a cross.
NOISE = 1e-13


def side_of(diff: Column, scale: Column) -> Column:
    """-1, 0 or 1: the sign of ``diff``, with rounding noise below ``NOISE * |scale|`` as 0."""
    eps = F.abs(scale) * NOISE
    return F.when(diff > eps, 1).when(diff < -eps, -1).when(diff.isNotNull(), 0)


def crossovers(df: DataFrame, fast: str, slow: str, up: str, down: str, scale: Column | None = None) -> DataFrame:
    """Bars where ``fast - slow`` changes side (a touch of zero is no signal)."""
    scale = F.col("close") if scale is None else scale
    side = side_of(F.col(fast) - F.col(slow), scale)
    marked = df.select("symbol", "date", "close", side.alias("_s"), F.lag(side).over(_w()).alias("_ps"))
    ps, cs = F.col("_ps"), F.col("_s")
    signal = F.when((ps <= 0) & (cs > 0), F.lit(up)).when((ps >= 0) & (cs < 0), F.lit(down))
    out = marked.withColumn("signal", signal).where(F.col("signal").isNotNull())
    return out.select("symbol", "date", "signal", "close")


def bollinger_breakouts(ind: DataFrame) -> DataFrame:
    """Bars whose close lies strictly outside the Bollinger bands."""
    ub, lb, close = F.col("boll_ub"), F.col("boll_lb"), F.col("close")
    side = F.when(side_of(close - ub, close) > 0, "above").when(side_of(close - lb, close) < 0, "below")
    out = ind.where(ub.isNotNull() & lb.isNotNull()).withColumn("side", side).where(F.col("side").isNotNull())
    return out.select("symbol", "date", "side", "close", "boll_ub", "boll_lb",
                      safe_ratio(ub - lb, F.col("boll")).alias("width"))


def volume_spikes(ind: DataFrame, lookback: int = 10, factor: float = 3.0) -> DataFrame:
    """Bars whose volume is at least ``factor`` times the mean of the previous ``lookback`` bars."""
    prior = _w().rowsBetween(-lookback, -1)
    prior_mean = F.when(F.count("volume").over(prior) == lookback, F.avg("volume").over(prior))
    out = ind.select("symbol", "date", "volume", prior_mean.alias("prior_mean"))
    out = out.where(F.col("volume").isNotNull() & (F.col("prior_mean") > 0)
                    & (F.col("volume") >= factor * F.col("prior_mean")))
    return out.withColumn("ratio", F.col("volume") / F.col("prior_mean"))


def rsi_zones(ind: DataFrame, high: float = 70.0, low: float = 30.0) -> DataFrame:
    """Each symbol's latest bar: RSI zone and how many bars in a row it has held."""
    rsi = F.col("rsi_14")
    zone = F.when(rsi > high, "overbought").when(rsi < low, "oversold").when(rsi.isNotNull(), "neutral")
    z = ind.select("symbol", "date", "rsi_14", zone.alias("zone"))
    changed = ~F.col("zone").eqNullSafe(F.lag("zone").over(_w()))
    z = z.withColumn("_run", F.sum(changed.cast("int")).over(_w().rowsBetween(Window.unboundedPreceding, 0)))
    z = z.withColumn("_len", F.row_number().over(Window.partitionBy("symbol", "_run").orderBy("date")))
    latest = z.withColumn("_last", F.max("date").over(Window.partitionBy("symbol"))).where(
        F.col("date") == F.col("_last"))
    return latest.select("symbol", "date", "rsi_14", "zone",
                         F.when(F.col("zone").isNotNull(), F.col("_len").cast("long")).alias("days_in_zone"))


def trend_strength_by_year(ind: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Per symbol and year: bars, mean and largest ADX, and bars with ADX at or above ``threshold``."""
    return ind.groupBy("symbol", F.year("date").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.avg("adx").alias("mean_adx"),
        F.count_if(F.col("adx") >= threshold).alias("trend_days"),
        F.max("adx").alias("max_adx"),
    )


def sma_crossover_backtest(ind: DataFrame) -> DataFrame:
    """Hold while the 30-bar average is above the 60-bar average on the previous bar."""
    above = (side_of(F.col("close_30_sma") - F.col("close_60_sma"), F.col("close")) > 0).cast("int")
    position = F.coalesce(F.lag(above).over(_w()), F.lit(0)).cast("int")
    out = ind.select("symbol", "date", "daily_return", position.alias("position"))
    out = out.withColumn("strategy_return",
                         F.col("position") * F.coalesce(F.col("daily_return"), F.lit(0.0)))
    return out.select("symbol", "date", "position", "strategy_return",
                      running_product(F.col("strategy_return") + 1).alias("equity"))


def running_product(factor: Column) -> Column:
    """Product of ``factor`` over a symbol's bars so far, as window sums of logarithms.

    Zero and negative factors are counted apart, so a total loss gives an
    equity of exactly 0 from that bar on.
    """
    so_far = _w().rowsBetween(Window.unboundedPreceding, 0)
    zeros = F.count_if(factor == 0).over(so_far)
    negatives = F.count_if(factor < 0).over(so_far)
    magnitude = F.exp(F.sum(F.when(factor != 0, F.log(F.abs(factor)))).over(so_far))
    sign = F.when(negatives % 2 == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(zeros > 0, F.lit(0.0)).otherwise(F.coalesce(magnitude, F.lit(1.0)) * sign)


def cross_section_return_rank(ind: DataFrame) -> DataFrame:
    """Rank every symbol's daily return against all symbols trading that day.

    Ranks come from counts of equal returns, so no task sorts a day's whole market.
    """
    r = ind.where(F.col("daily_return").isNotNull()).select("date", "symbol", "daily_return")
    places = value_positions(r, ["date"], "daily_return").select(
        "date", "daily_return", (F.col("total") - F.col("below") - F.col("n") + 1).cast("long").alias("rank"),
        F.col("total").alias("n_symbols"))
    r = r.join(places, ["date", "daily_return"]).select("date", "symbol", "daily_return", "rank", "n_symbols")
    n = F.col("n_symbols")
    return r.withColumn("pct", F.when(n == 1, F.lit(0.0)).otherwise((F.col("rank") - 1) / (n - 1)))


def exchange_breadth(ind: DataFrame, tickers: DataFrame) -> DataFrame:
    """Advancing, declining and unchanged symbols per exchange and day, with the A/D line."""
    r = ind.where(F.col("daily_return").isNotNull()).join(tickers.select("symbol", "exchange"), "symbol", "left")
    ret = F.col("daily_return")
    daily = r.groupBy("exchange", "date").agg(
        F.count_if(ret > 0).alias("n_up"),
        F.count_if(ret < 0).alias("n_down"),
        F.count_if(ret == 0).alias("n_flat"),
    ).withColumn("n_total", F.col("n_up") + F.col("n_down") + F.col("n_flat"))
    line = Window.partitionBy("exchange").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("ad_line", F.sum(F.col("n_up") - F.col("n_down")).over(line).cast("long"))


def top_movers(ind: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest absolute daily moves per day (ties by symbol)."""
    r = ind.where(F.col("daily_return").isNotNull()).select("date", "symbol", "daily_return")
    order = Window.partitionBy("date").orderBy(F.abs("daily_return").desc(), F.col("symbol").asc())
    ranked = r.withColumn("position", F.row_number().over(order).cast("long")).where(F.col("position") <= k)
    return ranked.select("date", "position", "symbol", "daily_return")
