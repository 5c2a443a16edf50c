"""From raw deliveries to clean bars: per-run bars and the current bar table.

Raw bars arrive once per download run, possibly twice within a run, in any
order, with NaN for missing prices and a text timestamp.  Two reductions matter:

* **run bars** - one row per ``(run_id, date)``: the bars one download delivered;
* **current bars** - one row per ``(symbol, date)``: the value of the latest
  request that delivered that day (ties: larger ``run_id``).

Both are a single ``groupBy`` with ``max(struct(...))``, where the struct is
ordered so that its maximum is the wanted row.  That keeps the work an
aggregate with map-side partial aggregation (Spark plans a sort-based aggregate
for a struct maximum): a symbol fetched again and again (an index can hold a
large share of all rows) is collapsed per ``(symbol, date)`` inside each map
task before anything is shuffled, and the shuffle key includes the day, so no
task ever holds all of one hot symbol's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.columns import local_trading_day, nan_to_null

# Value columns of a bar, in table order.
REQUEST_BUCKET_DAYS = 128
BAR_VALUES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def with_trading_day(raw: DataFrame, source: str = "bar_date", target: str = "date") -> DataFrame:
    """Add the exchange-local trading day parsed from the raw timestamp text."""
    return raw.withColumn(target, local_trading_day(source))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column; other columns are unchanged."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: nan_to_null(c) for c in doubles}) if doubles else df


def _extra_columns(df: DataFrame, known: list[str]) -> list[str]:
    return [c for c in df.columns if c not in known]


_RAW_BOOKKEEPING = ["run_id", "symbol", "bar_date", "date", "row_no", "received_at"]


def run_bars(bars_raw: DataFrame, keep_received_at: bool = True) -> DataFrame:
    """One row per ``(run_id, date)`` of a valid trading day.

    Copies of a day within a run keep the larger volume (a NULL volume loses);
    NaN becomes NULL.  Rows without a valid day are dropped (see
    :func:`quarantine`).  Extra source columns pass through.
    """
    return run_days(bars_raw, keep_received_at).where(F.col("date").isNotNull())


def run_days(bars_raw: DataFrame, keep_received_at: bool = True) -> DataFrame:
    """The run bars, and one row with a NULL date for each run that delivered invalid days."""
    clean = nan_as_null(with_trading_day(bars_raw))
    extras = _extra_columns(clean, _RAW_BOOKKEEPING + BAR_VALUES)
    tail = ["symbol"] + (["received_at"] if keep_received_at else [])
    ranked = F.struct(*[F.col(c) for c in ["volume", "close", "open", "high", "low",
                                             "dividends", "stock_splits"] + extras + tail])
    picked = clean.groupBy("run_id", "date").agg(F.max(ranked).alias("_w"))
    return picked.select(
        "run_id", F.col("_w.symbol").alias("symbol"), "date",
        *[F.col(f"_w.{c}").alias(c) for c in BAR_VALUES],
        *([F.col("_w.received_at").alias("received_at")] if keep_received_at else []),
        *[F.col(f"_w.`{c}`").alias(c) for c in extras],
    )


def quarantine(bars_raw: DataFrame) -> DataFrame:
    """Raw rows that carry no valid trading day, with the reason."""
    day = local_trading_day("bar_date")
    return bars_raw.where(day.isNull()).withColumn(
        "reason", F.when(F.col("bar_date").isNull(), F.lit("null_bar_date")).otherwise(F.lit("invalid_bar_date"))
    )


def current_bars(bars_raw: DataFrame, fetch_runs: DataFrame, with_run_id: bool = True,
                 with_requested_at: bool = False) -> DataFrame:
    """One row per ``(symbol, date)``: the bar of the latest request for that day.

    The latest request is the largest ``requested_at`` in ``fetch_runs`` (ties:
    larger ``run_id``); copies within that run keep the larger volume.  A later
    run replaces all values of the days it delivers, NULLs included, and leaves
    other days alone.  The result depends only on the set of raw rows, so
    merging the same runs in any order or batch gives the same table.
    """
    clean = nan_as_null(with_trading_day(bars_raw)).where(F.col("date").isNotNull())
    runs = fetch_runs.select("run_id", "requested_at")
    joined = clean.join(runs, "run_id", "left")
    extras = _extra_columns(clean, _RAW_BOOKKEEPING + BAR_VALUES)
    ranked = F.struct(
        F.col("requested_at"), F.col("run_id"), F.col("volume"),
        *[F.col(c) for c in ["close", "open", "high", "low", "dividends", "stock_splits"] + extras],
    )
    picked = joined.groupBy("symbol", "date").agg(F.max(ranked).alias("_w"))
    return picked.select(
        "symbol", "date",
        *([F.col("_w.requested_at").alias("requested_at")] if with_requested_at else []),
        *([F.col("_w.run_id").alias("run_id")] if with_run_id else []),
        *[F.col(f"_w.{c}").alias(c) for c in BAR_VALUES],
        *[F.col(f"_w.`{c}`").alias(c) for c in extras],
    )


def merge_current(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two current-bar tables that carry ``requested_at`` and ``run_id``.

    The row of the later request wins per ``(symbol, date)`` (ties: larger run
    id, then larger volume), the same order that built each side, so merging
    is associative, commutative and idempotent: batches may come in any order
    and a replayed batch changes nothing.
    """
    cols = [c for c in stored.columns if c not in ("symbol", "date", "requested_at", "run_id", "volume")]
    ranked = F.struct(F.col("requested_at"), F.col("run_id"), F.col("volume"), *[F.col(c) for c in cols])
    picked = stored.unionByName(incoming).groupBy("symbol", "date").agg(F.max(ranked).alias("_w"))
    return picked.select("symbol", "date", *[F.col(f"_w.{c}").alias(c) for c in
                                             ["requested_at", "run_id", "volume"] + cols]).select(*stored.columns)


def ingest(bars_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw bars into clean run bars and quarantined rows.

    Clean rows: one per ``(run_id, date)``, NaN as NULL, ``bar_date`` replaced by
    the trading day, ``row_no`` (a delivery detail) dropped.
    """
    clean = run_bars(bars_raw)
    return clean, quarantine(bars_raw)


def ingest_counts(bars_raw: DataFrame) -> DataFrame:
    """Per run: raw rows read, clean rows kept, rows quarantined and copies collapsed."""
    per_day = with_trading_day(bars_raw).groupBy("run_id", "date").agg(F.count(F.lit(1)).alias("_n"))
    valid = F.col("date").isNotNull()
    n = F.col("_n")
    return per_day.groupBy("run_id").agg(
        F.sum(n).alias("n_read"),
        F.count_if(valid).alias("n_kept"),
        F.sum(F.when(~valid, n).otherwise(0)).alias("n_quarantined"),
        F.sum(F.when(valid, n - 1).otherwise(0)).alias("n_collapsed"),
    )


def normalize_columns(bars_raw: DataFrame) -> DataFrame:
    """Rename the raw day column ``bar_date`` to ``date``; nothing else changes."""
    return bars_raw.withColumnRenamed("bar_date", "date")


def lowercase_columns(df: DataFrame, date_column: str = "bar_date") -> DataFrame:
    """Indicator-table layout: the day column first (as ``date``), names lower-cased."""
    rest = [c for c in df.columns if c != date_column]
    return df.select(F.col(f"`{date_column}`").alias("date"), *[F.col(f"`{c}`").alias(c.lower()) for c in rest])


def parse_dates(bars_raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw timestamp text with its trading day and validity."""
    raw = bars_raw.select(F.col("bar_date").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.withColumn("date", local_trading_day("raw")).withColumn("valid", F.col("date").isNotNull())


def scan_requests(current: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """For each request, the current bars of its symbol in ``[start_date, end_date)``.

    The symbol must match exactly; requests whose end is not after their start
    give no rows.  This is an interval join by buckets of ``REQUEST_BUCKET_DAYS``
    days: a request has a row for each bucket that it touches and meets the
    symbol's bars of that bucket only.  So a symbol that is requested again and
    again is spread over many join keys.
    """
    bucket = lambda date: F.floor(F.unix_date(date) / REQUEST_BUCKET_DAYS)
    runs = fetch_runs.select(
        "run_id", F.col("symbol").alias("_sym"),
        F.try_to_date("start_date", "yyyy-MM-dd").alias("_start"),
        F.try_to_date("end_date", "yyyy-MM-dd").alias("_end"),
    ).where(F.col("_end") > F.col("_start"))
    bars = current.drop("run_id").withColumn("_bucket", bucket(F.col("date")))
    runs = runs.withColumn("_in", F.explode(F.sequence(bucket(F.col("_start")), bucket(F.date_sub("_end", 1)))))
    joined = bars.join(runs, (bars["symbol"] == runs["_sym"]) & (bars["_bucket"] == runs["_in"])
                       & (bars["date"] >= runs["_start"]) & (bars["date"] < runs["_end"]))
    cols = [c for c in bars.columns if c not in ("symbol", "date", "_bucket")]
    return joined.select("run_id", "symbol", "date", *cols)
