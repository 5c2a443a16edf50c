"""Ready-to-run jobs: each takes a session and a folder of input tables.

The folder holds ``bars_raw.parquet``, ``fetch_runs.parquet`` and
``tickers.parquet``.  Every job reads the whole tables and returns a
DataFrame; jobs that write (snapshots, published tables, sinks) write under
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.config import INDEX_SYMBOL, INDICATOR_COLUMNS
from tickerlake.operators import analytics as A
from tickerlake.operators import bars as B
from tickerlake.operators import correlation as C
from tickerlake.operators import models as M
from tickerlake.operators import quality as Q
from tickerlake.operators import research as X
from tickerlake.operators import signals as S
from tickerlake.operators.features import FEATURE_COLUMNS, add_features, by_series, gate_missing_close
from tickerlake.operators.indicators import add_indicators
from tickerlake.operators.periods import add_indicators_by_period
from tickerlake.plans import runs as R
from tickerlake.session import new_work_path, shared_dir
from tickerlake.sinks.writers import (finish_replacement, has_data, read_partitioned, replace_by_copy, write_sized,
                                      write_truncate)
from tickerlake.sources import tables

log = logging.getLogger(__name__)

SYMBOL = ["symbol"]
CURRENT_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


# ---------------------------------------------------------------- inputs

def current(spark: SparkSession, data_dir: str, with_run_id: bool = False) -> DataFrame:
    """The current bar table of every symbol."""
    return B.current_bars(tables.bars_raw(spark, data_dir), tables.fetch_runs(spark, data_dir),
                          with_run_id=with_run_id)


def gated_bars(bars_raw: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Current bars of the symbols whose closes are all present, laid out for series work."""
    bars = B.current_bars(bars_raw, fetch_runs, with_run_id=False)
    return gate_missing_close(by_series(bars, SYMBOL, bars_raw.count()), SYMBOL)


def gated_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return gated_bars(tables.bars_raw(spark, data_dir), tables.fetch_runs(spark, data_dir))


def current_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_features(gated_current(spark, data_dir).select(*CURRENT_COLUMNS), SYMBOL)


def current_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Indicators first: their many window passes then carry only the bar columns.
    bars = gated_current(spark, data_dir).select(*CURRENT_COLUMNS)
    return add_features(add_indicators(bars, SYMBOL, layout=False), SYMBOL)


# ---------------------------------------------------------------- bars

RUN_GROUPS = 64


def ingest_into(spark: SparkSession, bars_raw: DataFrame, out_dir: str) -> DataFrame:
    """Write clean run bars (by symbol) and quarantined rows under ``out_dir``; return the counts."""
    clean, bad = B.ingest(bars_raw)
    # By symbol and a bounded number of run groups: few files, yet a symbol with very many runs has many writers.
    gathered = clean.repartition("symbol", F.pmod(F.xxhash64("run_id"), F.lit(RUN_GROUPS)))
    write_truncate(gathered, os.path.join(out_dir, "bars"), gather=False)
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    counts = B.ingest_counts(bars_raw).checkpoint(eager=True)
    total = counts.agg(*[F.sum(c).alias(c) for c in ["n_read", "n_kept", "n_quarantined", "n_collapsed"]]).first()
    log.info("ingest: read %s, kept %s, quarantined %s, collapsed %s", *total)
    return counts


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean run bars: one per (run_id, date), NaN as NULL; bad days quarantined.

    The clean bars are written partitioned by symbol, the quarantined raw rows
    aside with their reason; the clean table is returned as read back.
    """
    out_dir = new_work_path(spark, "ingest_bars")
    bars_raw = tables.bars_raw(spark, data_dir)
    ingest_into(spark, bars_raw, out_dir)
    columns = ["run_id", "symbol", "date", "open", "high", "low", "close", "volume", "dividends", "stock_splits",
               "received_at"]
    return read_back(spark, os.path.join(out_dir, "bars"), B.run_bars(bars_raw).select(*columns))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without a valid trading day, with the reason."""
    return B.quarantine(tables.bars_raw(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows read, kept, quarantined and collapsed by ingestion."""
    return B.ingest_counts(tables.bars_raw(spark, data_dir))


STORED_CURRENT_COLUMNS = ["symbol", "date", "requested_at", "run_id", "open", "high", "low", "close", "volume",
                          "dividends", "stock_splits"]


def merge_into_current_table(spark: SparkSession, bars_raw: DataFrame, fetch_runs: DataFrame,
                             table_path: str) -> None:
    """Upsert a batch of raw bars into the stored current-bar table at ``table_path``.

    Only the symbols the batch touches are read and rewritten; the merge keeps
    the later request per day, so batches may arrive in any order and a rerun
    changes nothing, also after a stop at any point.
    """
    finish_replacement(spark, table_path)
    incoming = B.current_bars(bars_raw, fetch_runs, with_requested_at=True).select(*STORED_CURRENT_COLUMNS)
    if has_data(spark, table_path):
        touched = incoming.select("symbol").distinct()
        stored = read_partitioned(spark, table_path).join(touched, "symbol", "left_semi")
        replace_by_copy(B.merge_current(stored.select(*STORED_CURRENT_COLUMNS), incoming), table_path)
    else:
        # A symbol's current bars are bounded by its trading days: one task per
        # symbol writes one file instead of every task writing a sliver of each.
        write_truncate(incoming.repartition("symbol"), table_path, gather=False)


def upsert_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (symbol, date) from the latest request that delivered it.

    Every run is merged into a stored current-bar table, which is returned as read back.
    """
    path = os.path.join(new_work_path(spark, "upsert_current_bars"), "current_bars")
    bars_raw, fetch_runs = tables.bars_raw(spark, data_dir), tables.fetch_runs(spark, data_dir)
    merge_into_current_table(spark, bars_raw, fetch_runs, path)
    return read_partitioned(spark, path).select(
        "symbol", "date", "run_id", "open", "high", "low", "close", "volume", "dividends", "stock_splits")


def bars_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the current bars of its symbol within its date range."""
    return B.scan_requests(current(spark, data_dir), tables.fetch_runs(spark, data_dir))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalize_columns(tables.bars_raw(spark, data_dir))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.lowercase_columns(tables.bars_raw(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.parse_dates(tables.bars_raw(spark, data_dir))


# ---------------------------------------------------------------- features

def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = add_features(current(spark, data_dir), SYMBOL)
    return rows.select("symbol", "date", *[f"close_lag_{i}" for i in range(1, 6)],
                       *[f"volume_lag_{i}" for i in range(1, 6)])


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = add_features(current(spark, data_dir), SYMBOL)
    return rows.select("symbol", "date", "close_rolling_mean", "volume_rolling_mean")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = add_features(current(spark, data_dir), SYMBOL)
    return rows.select("symbol", "date", "close_rolling_std", "volume_rolling_std")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select("symbol", "date", F.weekday("date").cast("long").alias("day_of_week"))


def month(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select("symbol", "date", F.month("date").cast("long").alias("month"))


def year(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select("symbol", "date", F.year("date").cast("long").alias("year"))


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_feature_rows(spark, data_dir).select("symbol", "date", "close", "daily_return")


def stored_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` partitioned by symbol under a fresh shared folder; return it as read back."""
    path = os.path.join(new_work_path(spark, name), name)
    write_truncate(df, path, gather=False)
    return read_back(spark, path, df)


def read_back(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """The table written at ``path`` with the columns of ``written``; empty when nothing was written."""
    if not has_data(spark, path):
        return spark.createDataFrame([], written.schema)
    return read_partitioned(spark, path).select(*written.columns)


def current_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table over the current bars of every symbol that passes the close gate."""
    return current_feature_rows(spark, data_dir).select(*CURRENT_COLUMNS, *FEATURE_COLUMNS)


def current_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current feature table, written partitioned by symbol and read back."""
    return stored_table(spark, current_feature_frame(spark, data_dir), "current_feature_table")


# ---------------------------------------------------------------- indicators

def _indicator_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    bars = gated_current(spark, data_dir).select(*CURRENT_COLUMNS)
    return add_indicators(bars, SYMBOL).select("symbol", "date", *columns)


def low_14(spark, data_dir):
    return _indicator_columns(spark, data_dir, "low_14")


def high_14(spark, data_dir):
    return _indicator_columns(spark, data_dir, "high_14")


def macd(spark, data_dir):
    return _indicator_columns(spark, data_dir, "macd", "macds", "macdh")


def rsi_14(spark, data_dir):
    return _indicator_columns(spark, data_dir, "rsi_14")


def boll(spark, data_dir):
    return _indicator_columns(spark, data_dir, "boll", "boll_ub", "boll_lb")


def close_30_sma(spark, data_dir):
    return _indicator_columns(spark, data_dir, "close_30_sma")


def close_60_sma(spark, data_dir):
    return _indicator_columns(spark, data_dir, "close_60_sma")


def cci_20(spark, data_dir):
    return _indicator_columns(spark, data_dir, "cci_20")


def stoch_k(spark, data_dir):
    return _indicator_columns(spark, data_dir, "stoch_k")


def stoch_d(spark, data_dir):
    return _indicator_columns(spark, data_dir, "stoch_k", "stoch_d")


def adx(spark, data_dir):
    return _indicator_columns(spark, data_dir, "dx", "adx", "adxr")


def wr_14(spark, data_dir):
    return _indicator_columns(spark, data_dir, "wr_14")


def ema_20(spark, data_dir):
    return _indicator_columns(spark, data_dir, "ema_20")


def indicator_rows(bars: DataFrame, *extra: str) -> DataFrame:
    """The indicator table over one bar per symbol and day; ``extra`` columns follow the bar's own."""
    columns = [*CURRENT_COLUMNS, *extra]
    rows = add_features(add_indicators(bars.select(*columns), SYMBOL, layout=False), SYMBOL)
    return rows.select(*columns, *FEATURE_COLUMNS, "low_14", "high_14", *INDICATOR_COLUMNS)


def indicator_table_of(bars_raw: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """The current indicator table of the given raw bars and requests."""
    return indicator_rows(gated_bars(bars_raw, fetch_runs))


def current_indicator_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table over the current bars of every symbol that passes the close gate."""
    return indicator_table_of(tables.bars_raw(spark, data_dir), tables.fetch_runs(spark, data_dir))


def current_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current indicator table, written partitioned by symbol and read back."""
    return stored_table(spark, current_indicator_frame(spark, data_dir), "current_indicator_table")


def adjusted_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table over split-adjusted bars, so that nothing jumps on a split day; written by symbol."""
    return stored_table(spark, adjusted_indicator_rows(spark, data_dir), "adjusted_indicator_table")


def adjusted_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicator_rows(A.split_adjusted_bars(gated_current(spark, data_dir)), "factor")


PERIOD_INDICATORS = ["rsi_6", "rsi_50", "close_10_sma", "close_200_sma", "cci_40", "wr_28", "ema_5", "ema_200",
                     "adx_wilder"]


def indicators_by_period(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Indicators for the periods given in their names, by default a set of short and long ones."""
    bars = gated_current(spark, data_dir).select(*CURRENT_COLUMNS)
    return add_indicators_by_period(bars, SYMBOL, PERIOD_INDICATORS if names is None else names).drop(*CURRENT_COLUMNS[2:])


# ---------------------------------------------------------------- validation

def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run with a header: the required raw columns it lacks (one error logged per failing run)."""
    return Q.logged_report(Q.required_columns_check(tables.fetch_runs(spark, data_dir)), ~F.col("passes"), logging.ERROR,
                           "run %s (%r) lacks required columns %s", ["run_id", "symbol", "missing"])


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that returned no bars (one warning logged per request)."""
    out = Q.empty_input_guard(tables.fetch_runs(spark, data_dir), tables.bars_raw(spark, data_dir))
    return Q.logged_report(out, F.lit(True), logging.WARNING, "run %s (%r) returned no data; nothing is written",
                           ["run_id", "symbol"])


def indicator_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run with a header: whether indicators can be computed (missing set logged once per failing run)."""
    return Q.logged_report(Q.indicator_input_guard(tables.fetch_runs(spark, data_dir)), ~F.col("computed"), logging.ERROR,
                           "run %s: indicators skipped, input lacks %s", ["run_id", "missing"])


def unknown_indicator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested names that are not known indicators (one warning logged per row)."""
    return Q.logged_report(Q.unknown_indicator_report(tables.fetch_runs(spark, data_dir)), F.lit(True), logging.WARNING,
                           "run %s asks for unknown indicator %r; skipped", ["run_id", "name"])


def missing_close_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_close_gate(current(spark, data_dir))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bar_quality_report(tables.bars_raw(spark, data_dir))


# ---------------------------------------------------------------- per-run tables

def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_feature_table(R.passing_run_bars(tables.fetch_runs(spark, data_dir), tables.bars_raw(spark, data_dir)))


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validated run: its bars with the requested indicators (unknown names warned once each)."""
    runs = tables.fetch_runs(spark, data_dir)
    names = Q.unknown_indicator_report(runs).select("name").distinct()
    Q.log_rows(names, logging.WARNING, "unknown indicator %r skipped", ["name"])
    return R.run_indicator_table(R.passing_run_bars(runs, tables.bars_raw(spark, data_dir)), runs)


def _published(spark: SparkSession, data_dir: str, indicators: bool) -> tuple[DataFrame, DataFrame]:
    runs = tables.fetch_runs(spark, data_dir)
    bars_raw = tables.bars_raw(spark, data_dir)
    shared_dir(spark)
    plan = R.publish_plan(Q.run_status(runs, bars_raw)).checkpoint(eager=True)
    sizes = R.published_file_rows(plan)
    # Surviving runs have passed validation.
    surviving = R.published_rows(B.run_bars(bars_raw, keep_received_at=False), plan)
    if indicators:
        return R.run_indicator_table(surviving, runs), sizes
    return R.run_feature_table(surviving).drop("open", "high", "low"), sizes


def _publish_and_read(spark: SparkSession, rows: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
    path = os.path.join(new_work_path(spark, name), name)
    write_sized(rows, sizes, path)
    return read_back(spark, path, rows)


def published_feature_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table left after every passing run's disposition, published per symbol and read back."""
    rows, sizes = _published(spark, data_dir, indicators=False)
    return _publish_and_read(spark, rows, sizes, "feature_data")


def published_technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table left after every passing run's disposition, published per symbol and read back."""
    rows, sizes = _published(spark, data_dir, indicators=True)
    return _publish_and_read(spark, rows, sizes, "technical_indicators")


def published_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: whether the published feature table agrees with the current bars."""
    return Q.published_table_audit(published_feature_data(spark, data_dir), current(spark, data_dir))


# ---------------------------------------------------------------- analytics

def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated current bars with their daily return."""
    return current_feature_rows(spark, data_dir).select("symbol", "date", "close", "volume", "daily_return")


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weekly_bars(current(spark, data_dir))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_returns(gated_current(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.yearly_summary(gated_current(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.max_drawdown(gated_current(spark, data_dir))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trading_gaps(current(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = B.run_bars(tables.bars_raw(spark, data_dir), keep_received_at=False)
    return A.price_revisions(bars, tables.fetch_runs(spark, data_dir))


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.corporate_actions(current(spark, data_dir))


def split_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.split_adjusted_close(current(spark, data_dir))


def download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date ranges still to be requested for each listed symbol."""
    return A.download_plan(current(spark, data_dir), tables.tickers(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.symbol_coverage(tables.fetch_runs(spark, data_dir), tables.bars_raw(spark, data_dir),
                             current(spark, data_dir), tables.tickers(spark, data_dir))


def exchange_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.exchange_daily_summary(_returns(spark, data_dir), tables.tickers(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_return_quantiles(_returns(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_active_symbols(current(spark, data_dir), tables.tickers(spark, data_dir))


def _gated_returns(bars_raw: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    bars = gate_missing_close(B.current_bars(bars_raw, fetch_runs), SYMBOL).select(*CURRENT_COLUMNS)
    return add_features(bars, SYMBOL).select("symbol", "date", "close", "volume", "daily_return")


def rolling_beta_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-pair rolling beta and correlation of every symbol to the index.

    The index series is read with the symbol filter at the scan, so only its
    own row groups are decoded for it.
    """
    bars_raw, fetch_runs = tables.bars_raw(spark, data_dir), tables.fetch_runs(spark, data_dir)
    index_raw = bars_raw.where(F.col("symbol") == INDEX_SYMBOL)
    return C.rolling_beta_to_index(_gated_returns(bars_raw, fetch_runs), _gated_returns(index_raw, fetch_runs))


def return_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.return_correlation_pairs(_returns(spark, data_dir), tables.tickers(spark, data_dir))


def correlation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = C.return_correlation_pairs(_returns(spark, data_dir), tables.tickers(spark, data_dir))
    return C.correlation_components(pairs)


def kmeans_symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.kmeans_symbol_clusters(_returns(spark, data_dir))


# ---------------------------------------------------------------- signals over the indicator table

def cross_section_return_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cross_section_return_rank(current_indicator_rows(spark, data_dir))


def exchange_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.exchange_breadth(current_indicator_rows(spark, data_dir), tables.tickers(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_movers(current_indicator_rows(spark, data_dir))


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rsi_zones(current_indicator_rows(spark, data_dir))


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.crossovers(current_indicator_rows(spark, data_dir), "macd", "macds", "bullish", "bearish")


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.crossovers(current_indicator_rows(spark, data_dir), "close_30_sma", "close_60_sma", "golden", "death")


def stochastic_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.crossovers(current_indicator_rows(spark, data_dir), "stoch_k", "stoch_d", "bullish", "bearish",
                        scale=F.lit(100.0))


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bollinger_breakouts(current_indicator_rows(spark, data_dir))


def trend_strength_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.trend_strength_by_year(current_indicator_rows(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.volume_spikes(current_indicator_rows(spark, data_dir))


def sma_crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sma_crossover_backtest(current_indicator_rows(spark, data_dir))


# ---------------------------------------------------------------- models

def next_day_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.next_day_direction(current_indicator_rows(spark, data_dir))


def next_day_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.next_day_return_forecast(adjusted_indicator_rows(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.volatility_forecast(adjusted_indicator_rows(spark, data_dir))


# ---------------------------------------------------------------- research

def predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator and year: how well it orders symbols by their next return."""
    return X.predictive_power(adjusted_indicator_rows(spark, data_dir))


def momentum_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and month: the return of holding the past year's winners."""
    return X.momentum_portfolio(A.split_adjusted_close(gated_current(spark, data_dir)), tables.tickers(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """By month: errors of the return and volatility forecasts on bars that their models had not seen."""
    return X.forecast_backtest(adjusted_indicator_rows(spark, data_dir))
