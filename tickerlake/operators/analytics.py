"""Per-symbol summaries of the current bars: resampling, drawdowns, gaps,
revisions, corporate actions and coverage.

Inputs are current bars (one row per symbol and day) unless stated.  Per-symbol
work is a window over the symbol's own bars or a ``groupBy`` whose partial
aggregation runs map-side; nothing gathers a symbol's history in one place
beyond the window partition Spark already sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import safe_ratio
from tickerlake.operators.positions import exact_median, same_keys

def _w() -> Window:
    """A symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def _all() -> Window:
    """All bars of a symbol."""
    return Window.partitionBy("symbol")


def weekly_bars(current: DataFrame) -> DataFrame:
    """Weekly bars: Monday-started weeks with first open, last close, extremes and volume."""
    week = F.date_trunc("week", F.col("date")).cast("date")
    return (
        current.withColumn("week_start", week)
        .groupBy("symbol", "week_start")
        .agg(
            F.min(F.struct("date", "open")).getField("open").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max(F.struct("date", "close")).getField("close").alias("close"),
            F.sum("volume").cast("long").alias("volume"),
            F.count(F.lit(1)).alias("n_bars"),
        )
    )


def monthly_returns(current: DataFrame) -> DataFrame:
    """Return per calendar month from month-end closes; months without bars are skipped."""
    months = (
        current.groupBy("symbol", F.year("date").cast("long").alias("year"),
                        F.month("date").cast("long").alias("month"))
        .agg(F.max(F.struct("date", "close")).getField("close").alias("month_close"))
    )
    prev = F.lag("month_close").over(Window.partitionBy("symbol").orderBy("year", "month"))
    return months.withColumn("monthly_return", safe_ratio(F.col("month_close"), prev) - 1)


def yearly_summary(current: DataFrame) -> DataFrame:
    """Per symbol and calendar year: first and last close, extremes, volume and return."""
    out = current.groupBy("symbol", F.year("date").cast("long").alias("year")).agg(
        F.min(F.struct("date", "close")).getField("close").alias("first_close"),
        F.max(F.struct("date", "close")).getField("close").alias("last_close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").cast("long").alias("total_volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    return out.withColumn("year_return", safe_ratio(F.col("last_close"), F.col("first_close")) - 1)


def max_drawdown(current: DataFrame) -> DataFrame:
    """Each symbol's largest fall from a running peak of close, with its dates."""
    peak = F.max("close").over(_w().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dd = current.select("symbol", "date", "close", peak.alias("peak")).withColumn(
        "dd", F.when(F.col("peak") == 0, F.lit(0.0)).otherwise(1 - F.col("close") / F.col("peak")))
    dd = dd.withColumn("max_drawdown", F.max("dd").over(_all()))
    dd = dd.withColumn("trough_date", F.min(F.when(F.col("dd") == F.col("max_drawdown"), F.col("date"))).over(_all()))
    dd = dd.withColumn("_tpeak", F.max(F.when(F.col("date") == F.col("trough_date"), F.col("peak"))).over(_all()))
    dd = dd.withColumn("peak_date", F.min(F.when((F.col("date") <= F.col("trough_date"))
                                                 & (F.col("close") == F.col("_tpeak")), F.col("date"))).over(_all()))
    return dd.where(F.col("date") == F.col("trough_date")).select("symbol", "max_drawdown", "peak_date", "trough_date")


def trading_gaps(current: DataFrame, min_gap_days: int = 5) -> DataFrame:
    """Consecutive bars more than a long weekend apart."""
    prev = F.lag("date").over(_w())
    gaps = current.select("symbol", prev.alias("prev_date"), "date")
    gaps = gaps.withColumn("gap_days", F.datediff("date", "prev_date").cast("long"))
    return gaps.where(F.col("gap_days") >= min_gap_days)


def price_revisions(run_bars: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per (symbol, date) delivered by two or more runs: first and last close and change.

    A symbol fetched again and again shows up in many runs; the per-day
    aggregate combines them map-side before the shuffle.
    """
    keyed = run_bars.join(fetch_runs.select("run_id", "requested_at"), "run_id", "left")
    order = F.struct("requested_at", "run_id", "close")
    out = keyed.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min(order).getField("close").alias("first_close"),
        F.max(order).getField("close").alias("last_close"),
    ).where(F.col("n_runs") >= 2)
    first, last = F.col("first_close"), F.col("last_close")
    return out.withColumns({
        "rel_change": safe_ratio(last, first) - 1,
        "changed": ~first.eqNullSafe(last),
    })


def corporate_actions(current: DataFrame) -> DataFrame:
    """Bars with a dividend or a split."""
    div, split = F.col("dividends"), F.col("stock_splits")
    acts = current.where((div > 0) | (split > 0))
    kind = F.when((div > 0) & (split > 0), "both").when(div > 0, "dividend").otherwise("split")
    return acts.select("symbol", "date", kind.alias("kind"), F.coalesce(div, F.lit(0.0)).alias("dividend"),
                       F.when(split != 0, split).alias("split_ratio"), "close")


def split_factor() -> Column:
    """The product of all later split ratios of the symbol, 1 if there are none."""
    # Backwards in time the frame only grows, so each row adds one ratio.
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.product(F.when(F.col("stock_splits") > 0, F.col("stock_splits"))).over(later), F.lit(1.0))


def split_adjusted_bars(current: DataFrame) -> DataFrame:
    """Bars with prices divided, and volumes multiplied, by the ratios of all later splits."""
    prices = {c: F.col(c) / F.col("factor") for c in ("open", "high", "low", "close")}
    return current.withColumn("factor", split_factor()).withColumns(
        prices | {"volume": F.col("volume").cast("double") * F.col("factor")})


def split_adjusted_close(current: DataFrame) -> DataFrame:
    """Close divided by the product of all later split ratios of the symbol."""
    out = current.select("symbol", "date", "close", split_factor().alias("factor"))
    return out.withColumn("adj_close", F.col("close") / F.col("factor"))


def download_plan(current: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per listed symbol, the runs of trading days without a close, as ranges to request.

    An exchange trades on the days on which any of its symbols has a bar.
    """
    listed = tickers.select("symbol", "exchange", "first_trade", "delisted")
    # At most one row for each exchange and calendar day, whatever the data hold.
    days = current.join(listed, "symbol").select("exchange", "date").distinct()
    due = listed.join(F.broadcast(days), "exchange").where(
        (F.col("date") >= F.col("first_trade")) & (F.col("delisted").isNull() | (F.col("date") < F.col("delisted"))))
    closes = current.where(F.col("close").isNotNull()).select("symbol", "date", F.lit(1).alias("has"))
    days_so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = due.join(closes, ["symbol", "date"], "left").withColumn("closes_before", F.count("has").over(days_so_far))
    return runs.where(F.col("has").isNull()).groupBy("symbol", "closes_before").agg(
        F.min("date").alias("start_date"), F.date_add(F.max("date"), 1).alias("end_date"),
        F.count(F.lit(1)).alias("n_days")).drop("closes_before")


def symbol_coverage(fetch_runs: DataFrame, bars_raw: DataFrame, current: DataFrame, tickers: DataFrame) -> DataFrame:
    """Requested, delivered and listed symbols reconciled, one row per symbol text."""
    delivered = bars_raw.select("run_id").distinct()
    runs = fetch_runs.join(delivered.withColumn("_has", F.lit(True)), "run_id", "left").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("_has").isNull()).alias("n_empty_runs"),
    )
    listing = tickers.select("symbol", "first_trade", "delisted", F.lit(True).alias("listed"))
    bars = current.join(listing, "symbol", "left").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_current_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("listed") & ((F.col("date") < F.col("first_trade"))
                                      | (F.col("date") >= F.col("delisted")))).alias("outside_listing"),
    )
    names = fetch_runs.select("symbol").union(tickers.select("symbol")).distinct()
    out = names.join(runs, "symbol", "left").join(bars, "symbol", "left").join(
        listing.select("symbol", "listed"), "symbol", "left")
    return out.select(
        "symbol",
        F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"),
        F.coalesce("n_empty_runs", F.lit(0)).cast("long").alias("n_empty_runs"),
        F.coalesce("n_current_bars", F.lit(0)).cast("long").alias("n_current_bars"),
        "first_date", "last_date",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("outside_listing", F.lit(0)).cast("long").alias("outside_listing"),
    )


def with_exchange(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Attach the listing exchange (NULL for unlisted symbols)."""
    return df.join(tickers.select("symbol", "exchange"), "symbol", "left")


def exchange_daily_summary(returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per exchange and day: symbols trading, volume, and the spread of daily returns."""
    r = F.col("daily_return")
    key = ["exchange", "date"]
    listed = with_exchange(returns, tickers)
    summary = listed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.sum("volume").cast("long").alias("total_volume"),
        F.avg(r).alias("mean_return"),
        F.stddev_samp(r).alias("stddev_return"),
    )
    medians = exact_median(listed, key, "daily_return").select(
        *[F.col(k).alias(f"_{k}") for k in key], F.col("median").alias("median_return"))
    return summary.join(medians, same_keys(summary, medians, key), "left").select(*summary.columns, "median_return")


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles 1, 5, 50, 95, 99 of each symbol's daily returns from a quantile sketch."""
    r = returns.where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", [0.01, 0.05, 0.5, 0.95, 0.99], accuracy)
    out = r.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("symbol", "n", *[F.col("_q")[i].alias(n) for i, n in
                                       enumerate(["p01", "p05", "p50", "p95", "p99"])])


def approx_active_symbols(current: DataFrame, tickers: DataFrame) -> DataFrame:
    """Symbols trading per exchange and day.

    Current bars are unique per symbol and day, so a plain count is exact and
    costs no more than a sketch.
    """
    keyed = with_exchange(current.select("symbol", "date"), tickers)
    return keyed.groupBy("exchange", "date").agg(F.count("symbol").alias("approx_symbols"))
