"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<JOB>_SQL`` constant computes, over views named ``bars_raw``,
``fetch_runs`` and ``tickers``, the same rows as the job of that name in
:mod:`tickerlake.plans.jobs`, written the plain way (row_number picks, list
folds for the exponential means).  The tests run both and compare.  The
exponential means fold over the last L rows, with L chosen so that older rows
weigh less than 1e-16 of the result.
"""

from __future__ import annotations

# Valid trading day, NaN as NULL, and the shared picks of run bars and current bars.
# NaN is tested as "neither finite nor infinite": DuckDB folds isnan() to false on
# Parquet columns whose statistics carry no NaN count.
_BASE = """
raw AS (
  SELECT *,
    CASE WHEN regexp_full_match(substr(bar_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d')::DATE END AS date
  FROM bars_raw
),
clean AS (
  SELECT run_id, symbol, date,
    CASE WHEN (NOT isfinite(open) AND NOT isinf(open)) THEN NULL ELSE open END AS open,
    CASE WHEN (NOT isfinite(high) AND NOT isinf(high)) THEN NULL ELSE high END AS high,
    CASE WHEN (NOT isfinite(low) AND NOT isinf(low)) THEN NULL ELSE low END AS low,
    CASE WHEN (NOT isfinite(close) AND NOT isinf(close)) THEN NULL ELSE close END AS close,
    volume,
    CASE WHEN (NOT isfinite(dividends) AND NOT isinf(dividends)) THEN NULL ELSE dividends END AS dividends,
    CASE WHEN (NOT isfinite(stock_splits) AND NOT isinf(stock_splits)) THEN NULL ELSE stock_splits END AS stock_splits,
    received_at
  FROM raw WHERE date IS NOT NULL
),
cur AS (
  SELECT symbol, date, run_id, open, high, low, close, volume, dividends, stock_splits FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.symbol, c.date ORDER BY f.requested_at DESC NULLS LAST,
      c.run_id DESC, c.volume DESC NULLS LAST, c.close DESC NULLS LAST, c.open DESC NULLS LAST,
      c.high DESC NULLS LAST, c.low DESC NULLS LAST, c.dividends DESC NULLS LAST,
      c.stock_splits DESC NULLS LAST) AS rn
    FROM clean c LEFT JOIN fetch_runs f ON c.run_id = f.run_id
  ) WHERE rn = 1
),
gated AS (
  SELECT * FROM cur WHERE symbol NOT IN (SELECT symbol FROM cur WHERE close IS NULL)
),
rb AS (
  SELECT run_id, symbol, date, open, high, low, close, volume, dividends, stock_splits, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, date ORDER BY volume DESC NULLS LAST,
      close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
      dividends DESC NULLS LAST, stock_splits DESC NULLS LAST, received_at DESC NULLS LAST) AS rn
    FROM clean
  ) WHERE rn = 1
)"""

WITH_BASE = "WITH " + _BASE


def _features(src: str, key: str) -> str:
    lags_c = ",\n".join(f"    lag(close, {i}) OVER w AS close_lag_{i}" for i in range(1, 6))
    lags_v = ",\n".join(f"    CAST(lag(volume, {i}) OVER w AS DOUBLE) AS volume_lag_{i}" for i in range(1, 6))
    return f"""
feat AS (
  SELECT *,
{lags_c},
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS close_rolling_mean,
    CASE WHEN count(close) OVER w10 = 10 THEN stddev_samp(close) OVER w10 END AS close_rolling_std,
{lags_v},
    CASE WHEN count(volume) OVER w10 = 10 THEN avg(volume) OVER w10 END AS volume_rolling_mean,
    CASE WHEN count(volume) OVER w10 = 10 THEN stddev_samp(volume) OVER w10 END AS volume_rolling_std,
    CAST(isodow(date) - 1 AS BIGINT) AS day_of_week,
    CAST(month(date) AS BIGINT) AS month,
    CAST(year(date) AS BIGINT) AS year,
    CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return
  FROM {src}
  WINDOW w AS (PARTITION BY {key} ORDER BY date),
         w10 AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)"""


def _ewm(col: str, beta: str, rows: int) -> str:
    return (f"list_reduce(list({col}) OVER (PARTITION BY _key ORDER BY date ROWS BETWEEN {rows} PRECEDING "
            f"AND CURRENT ROW), lambda a, y: a * ({beta}) + y) * (1 - ({beta})) / (1 - pow({beta}, "
            f"count(*) OVER (PARTITION BY _key ORDER BY date ROWS BETWEEN {rows} PRECEDING AND CURRENT ROW)))")


def _indicators(src: str, key: str) -> str:
    return f"""
i0 AS (
  SELECT *, {key} AS _key,
    coalesce(close - lag(close) OVER w, 0) AS _d,
    high - lag(high) OVER w AS _u,
    lag(low) OVER w - low AS _v,
    min(low) OVER w14 AS low_14,
    max(high) OVER w14 AS high_14,
    avg(close) OVER w20 AS boll,
    stddev_samp(close) OVER w20 AS _bsd,
    avg(close) OVER w30 AS close_30_sma,
    avg(close) OVER w60 AS close_60_sma,
    (high + low + close) / 3 AS _tp
  FROM {src}
  WINDOW w AS (PARTITION BY {key} ORDER BY date),
         w14 AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         w60 AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
i1 AS (
  SELECT *,
    greatest(_d, 0) AS _gain, greatest(-_d, 0) AS _loss,
    CASE WHEN _u IS NULL OR _v IS NULL THEN 0 WHEN _u > greatest(_v, 0) THEN _u ELSE 0 END AS _pdm,
    CASE WHEN _u IS NULL OR _v IS NULL THEN 0 WHEN _v > greatest(_u, 0) THEN _v ELSE 0 END AS _mdm,
    avg(_tp) OVER w20 AS _tpm,
    list_filter(list(_tp) OVER w20, lambda x: x IS NOT NULL) AS _tps,
    max(_tp) OVER w20 AS _tpmax, min(_tp) OVER w20 AS _tpmin,
    CASE WHEN high_14 - low_14 <> 0 THEN 100 * (close - low_14) / (high_14 - low_14) END AS stoch_k,
    CASE WHEN high_14 - low_14 <> 0 THEN -100 * (high_14 - close) / (high_14 - low_14) END AS wr_14,
    boll + 2 * _bsd AS boll_ub, boll - 2 * _bsd AS boll_lb
  FROM i0
  WINDOW w20 AS (PARTITION BY _key ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
i2 AS (
  SELECT *,
    {_ewm('close', '11.0/13', 240)} AS _ema12,
    {_ewm('close', '25.0/27', 500)} AS _ema26,
    {_ewm('close', '19.0/21', 390)} AS ema_20,
    {_ewm('_gain', '13.0/14', 520)} AS _g,
    {_ewm('_loss', '13.0/14', 520)} AS _l,
    {_ewm('_pdm', '13.0/14', 520)} AS _p,
    {_ewm('_mdm', '13.0/14', 520)} AS _n,
    avg(stoch_k) OVER (PARTITION BY _key ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS stoch_d,
    CASE WHEN _tp IS NULL OR _tpmax = _tpmin THEN NULL
         ELSE (_tp - _tpm) / (0.015 * list_avg(list_transform(_tps, lambda e: abs(e - _tpm)))) END AS cci_20
  FROM i1
),
i3 AS (
  SELECT *, _ema12 - _ema26 AS macd,
    CASE WHEN _g + _l <> 0 THEN 100 * _g / (_g + _l) END AS rsi_14,
    CASE WHEN _p + _n <> 0 THEN 100 * abs(_p - _n) / (_p + _n) ELSE 0 END AS dx
  FROM i2
),
i4 AS (
  SELECT *, {_ewm('macd', '8.0/10', 180)} AS macds, {_ewm('dx', '5.0/7', 120)} AS adx FROM i3
),
ind AS (
  SELECT *, macd - macds AS macdh, {_ewm('adx', '5.0/7', 120)} AS adxr FROM i4
)"""


_FEATURE_NAMES = ", ".join(
    [f"close_lag_{i}" for i in range(1, 6)] + ["close_rolling_mean", "close_rolling_std"]
    + [f"volume_lag_{i}" for i in range(1, 6)] + ["volume_rolling_mean", "volume_rolling_std"]
    + ["day_of_week", "month", "year", "daily_return"])
_INDICATOR_NAMES = ("low_14, high_14, macd, macds, macdh, rsi_14, boll, boll_ub, boll_lb, close_30_sma, "
                    "close_60_sma, cci_20, stoch_k, stoch_d, dx, adx, adxr, wr_14, ema_20")

# Current bars, features over all symbols, and indicators over gated symbols.
_CURRENT_FEATURES = WITH_BASE + "," + _features("cur", "symbol")
_GATED_FEATURES = WITH_BASE + "," + _features("gated", "symbol")
_GATED_INDICATORS = _GATED_FEATURES + "," + _indicators("feat", "symbol")

UPSERT_CURRENT_BARS_SQL = WITH_BASE + """
SELECT symbol, date, run_id, open, high, low, close, volume, dividends, stock_splits FROM cur"""

INGEST_BARS_SQL = WITH_BASE + """
SELECT run_id, symbol, date, open, high, low, close, volume, dividends, stock_splits, received_at FROM rb"""

BARS_SCAN_SQL = WITH_BASE + """
SELECT f.run_id, c.symbol, c.date, c.open, c.high, c.low, c.close, c.volume, c.dividends, c.stock_splits
FROM cur c JOIN fetch_runs f ON c.symbol = f.symbol
  AND c.date >= try_strptime(f.start_date, '%Y-%m-%d')::DATE
  AND c.date < try_strptime(f.end_date, '%Y-%m-%d')::DATE"""

NORMALIZE_COLUMNS_SQL = """
SELECT run_id, symbol, bar_date AS date, open, high, low, close, volume, dividends, stock_splits, row_no,
  received_at FROM bars_raw"""

LOWERCASE_COLUMNS_SQL = """
SELECT bar_date AS date, run_id, symbol, open, high, low, close, volume, dividends, stock_splits, row_no,
  received_at FROM bars_raw"""

PARSE_DATE_SQL = """
SELECT raw, date, date IS NOT NULL AS valid FROM (
  SELECT DISTINCT bar_date AS raw,
    CASE WHEN regexp_full_match(substr(bar_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d')::DATE END AS date
  FROM bars_raw WHERE bar_date IS NOT NULL)"""

LAG_FEATURES_SQL = _CURRENT_FEATURES + """
SELECT symbol, date, close_lag_1, close_lag_2, close_lag_3, close_lag_4, close_lag_5,
  volume_lag_1, volume_lag_2, volume_lag_3, volume_lag_4, volume_lag_5 FROM feat"""

ROLLING_MEAN_SQL = _CURRENT_FEATURES + """
SELECT symbol, date, close_rolling_mean, volume_rolling_mean FROM feat"""

ROLLING_STD_SQL = _CURRENT_FEATURES + """
SELECT symbol, date, close_rolling_std, volume_rolling_std FROM feat"""

DAY_OF_WEEK_SQL = _CURRENT_FEATURES + "\nSELECT symbol, date, day_of_week FROM feat"
MONTH_SQL = _CURRENT_FEATURES + "\nSELECT symbol, date, month FROM feat"
YEAR_SQL = _CURRENT_FEATURES + "\nSELECT symbol, date, year FROM feat"

DAILY_RETURN_SQL = _GATED_FEATURES + "\nSELECT symbol, date, close, daily_return FROM feat"

CURRENT_FEATURE_TABLE_SQL = _GATED_FEATURES + f"""
SELECT symbol, date, open, high, low, close, volume, {_FEATURE_NAMES} FROM feat"""

LOW_14_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, low_14 FROM ind"
HIGH_14_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, high_14 FROM ind"
MACD_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, macd, macds, macdh FROM ind"
RSI_14_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, rsi_14 FROM ind"
BOLL_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, boll, boll_ub, boll_lb FROM ind"
CLOSE_30_SMA_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, close_30_sma FROM ind"
CLOSE_60_SMA_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, close_60_sma FROM ind"
CCI_20_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, cci_20 FROM ind"
STOCH_K_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, stoch_k FROM ind"
STOCH_D_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, stoch_k, stoch_d FROM ind"
ADX_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, dx, adx, adxr FROM ind"
WR_14_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, wr_14 FROM ind"
EMA_20_SQL = _GATED_INDICATORS + "\nSELECT symbol, date, ema_20 FROM ind"

CURRENT_INDICATOR_TABLE_SQL = _GATED_INDICATORS + f"""
SELECT symbol, date, open, high, low, close, volume, {_FEATURE_NAMES}, {_INDICATOR_NAMES} FROM ind"""

_TABLE_NAMES = f"{_FEATURE_NAMES}, {_INDICATOR_NAMES}"

ADJUSTED_INDICATOR_TABLE_SQL = WITH_BASE + """,
factors AS (SELECT *, coalesce(product(CASE WHEN stock_splits > 0 THEN stock_splits END) OVER (
    PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS factor FROM gated),
adjusted AS (SELECT symbol, date, open / factor AS open, high / factor AS high, low / factor AS low,
    close / factor AS close, volume * factor AS volume, factor FROM factors),""" + _features("adjusted", "symbol") + "," \
    + _indicators("feat", "symbol") + f"""
SELECT symbol, date, open, high, low, close, volume, factor, {_TABLE_NAMES} FROM ind"""

RUN_TICKER_RANGE_SQL = WITH_BASE + """,
chosen AS (SELECT * FROM cur WHERE symbol IN (SELECT symbol FROM tickers WHERE exchange = 'NXA')
    AND date >= DATE '2020-01-01' AND date < DATE '2026-07-01'),
complete AS (SELECT * FROM chosen WHERE symbol NOT IN (SELECT symbol FROM chosen WHERE close IS NULL)),
""" + _features("complete", "symbol") + "," + _indicators("feat", "symbol") + f"""
SELECT symbol, date, open, high, low, close, volume, {_TABLE_NAMES} FROM ind"""

DOWNLOAD_PLAN_SQL = WITH_BASE + """,
days AS (SELECT DISTINCT exchange, date FROM cur JOIN tickers USING (symbol)),
due AS (SELECT t.symbol, d.date, EXISTS (SELECT 1 FROM cur c WHERE c.symbol = t.symbol AND c.date = d.date
          AND c.close IS NOT NULL) AS has
        FROM tickers t JOIN days d ON d.exchange = t.exchange AND d.date >= t.first_trade
          AND (t.delisted IS NULL OR d.date < t.delisted)),
places AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
             - row_number() OVER (PARTITION BY symbol, has ORDER BY date) AS run FROM due)
SELECT symbol, min(date) AS start_date, max(date) + 1 AS end_date, count(*) AS n_days
FROM places WHERE NOT has GROUP BY symbol, run"""

REQUIRED_COLUMNS_CHECK_SQL = """
SELECT run_id, symbol, missing, missing[1] AS first_missing, len(missing) = 0 AS passes FROM (
  SELECT run_id, symbol,
    list_filter(['Close', 'Volume', 'Low', 'High'], lambda x: NOT list_contains(header, x)) AS missing
  FROM fetch_runs WHERE len(header) > 0)"""

EMPTY_INPUT_GUARD_SQL = """
SELECT run_id, symbol, start_date, end_date, requested_at FROM fetch_runs
WHERE run_id NOT IN (SELECT DISTINCT run_id FROM bars_raw)"""

INDICATOR_INPUT_GUARD_SQL = """
SELECT run_id, missing, len(missing) = 0 AS computed FROM (
  SELECT run_id, list_sort(list_filter(['close', 'high', 'low'], lambda c: NOT list_contains(
    list_transform(header, lambda h: CASE h WHEN 'Close' THEN 'close' WHEN 'Low' THEN 'low'
                                          WHEN 'High' THEN 'high' ELSE h END), c))) AS missing
  FROM fetch_runs WHERE len(header) > 0)"""

UNKNOWN_INDICATOR_REPORT_SQL = """
SELECT run_id, name, CAST(min(pos) AS INTEGER) AS position FROM (
  SELECT run_id, unnest(indicators) AS name, unnest(range(len(indicators))) AS pos FROM fetch_runs
  WHERE indicators IS NOT NULL)
WHERE name IS NULL OR name NOT IN ('macd', 'rsi_14', 'boll', 'close_30_sma', 'close_60_sma', 'cci_20',
  'stoch_k', 'stoch_d', 'adx', 'wr_14', 'ema_20')
GROUP BY run_id, name"""

MISSING_CLOSE_GATE_SQL = WITH_BASE + """
SELECT symbol, count(*) FILTER (WHERE close IS NULL) AS n_missing, count(*) AS n_bars,
  min(date) FILTER (WHERE close IS NULL) AS first_missing
FROM cur GROUP BY symbol HAVING count(*) FILTER (WHERE close IS NULL) > 0"""

BAR_QUALITY_REPORT_SQL = WITH_BASE + """,
d AS (SELECT run_id, symbol, bar_date, open, high, low, close, volume, dividends, stock_splits, row_no,
        received_at, date, count(*) AS m
      FROM raw GROUP BY ALL),
conf AS (SELECT run_id, count(*) AS n_conflicts FROM (
           SELECT run_id, date FROM (SELECT DISTINCT run_id, date, open, high, low, close, volume, dividends,
             stock_splits FROM d WHERE date IS NOT NULL) GROUP BY run_id, date HAVING count(*) > 1)
         GROUP BY run_id)
SELECT d.run_id, sum(m) AS n_rows, sum(m - 1) AS n_copies, coalesce(any_value(conf.n_conflicts), 0) AS n_conflicts,
  sum(CASE WHEN date IS NULL THEN m ELSE 0 END) AS n_bad_date,
  sum(CASE WHEN close IS NULL THEN m ELSE 0 END) AS n_null_close,
  sum(CASE WHEN (NOT isfinite(close) AND NOT isinf(close)) THEN m ELSE 0 END) AS n_nan_close,
  sum(CASE WHEN close = 0 THEN m ELSE 0 END) AS n_zero_close,
  sum(CASE WHEN volume IS NULL THEN m ELSE 0 END) AS n_null_volume,
  sum(CASE WHEN high IS NOT NULL AND low IS NOT NULL AND NOT (NOT isfinite(high) AND NOT isinf(high)) AND NOT (NOT isfinite(low) AND NOT isinf(low)) AND high < low
      THEN m ELSE 0 END) AS n_high_below_low
FROM d LEFT JOIN conf ON d.run_id = conf.run_id GROUP BY d.run_id"""

# Run status, checked in order: no data, missing columns, bad date, missing close, ok.
_RUN_STATUS = WITH_BASE + """,
days AS (
  SELECT run_id, date, close FROM (
    SELECT run_id, date, CASE WHEN (NOT isfinite(close) AND NOT isinf(close)) THEN NULL ELSE close END AS close,
      row_number() OVER (PARTITION BY run_id, date ORDER BY volume DESC NULLS LAST,
        (close IS NULL OR (NOT isfinite(close) AND NOT isinf(close)))) AS rn
    FROM raw) WHERE rn = 1
),
stats AS (
  SELECT run_id, count(date) AS n_bars, bool_or(date IS NULL) AS bad,
    bool_or(date IS NOT NULL AND close IS NULL) AS miss
  FROM days GROUP BY run_id
),
status AS (
  SELECT f.*, CASE
      WHEN s.run_id IS NULL THEN 'no_data'
      WHEN NOT list_has_all(f.header, ['Close', 'Volume', 'Low', 'High']) THEN 'missing_columns'
      WHEN s.bad THEN 'bad_date'
      WHEN s.miss THEN 'missing_close'
      ELSE 'ok' END AS status,
    coalesce(s.n_bars, 0) AS n_bars
  FROM fetch_runs f LEFT JOIN stats s ON f.run_id = s.run_id
),
okbars AS (
  SELECT rb.* FROM rb JOIN status s ON rb.run_id = s.run_id WHERE s.status = 'ok'
),
plan AS (
  SELECT *,
    min((requested_at, run_id)) OVER (PARTITION BY symbol) AS _first,
    coalesce(max(CASE WHEN disp = 'WRITE_TRUNCATE' THEN (requested_at, run_id) END) OVER (PARTITION BY symbol),
             min((requested_at, run_id)) OVER (PARTITION BY symbol)) AS _reset
  FROM (SELECT *, coalesce(write_disposition, 'WRITE_TRUNCATE') AS disp FROM status WHERE status = 'ok')
),
plan2 AS (
  SELECT run_id, (requested_at, run_id) = _first OR disp <> 'WRITE_EMPTY' AS published,
    (requested_at, run_id) = _reset OR ((requested_at, run_id) > _reset AND disp = 'WRITE_APPEND') AS survives
  FROM plan
)"""

RUN_DOWNLOADS_SQL = _RUN_STATUS + """
SELECT s.run_id, s.symbol, s.status, CAST(s.n_bars AS BIGINT) AS n_bars, coalesce(p.published, false) AS published
FROM status s LEFT JOIN plan2 p ON s.run_id = p.run_id"""

STREAM_RUN_STATUS_SQL = _RUN_STATUS + """
SELECT run_id, symbol, status, CAST(n_bars AS BIGINT) AS n_bars FROM status"""

_RUN_FEATURES = _RUN_STATUS + "," + _features("okbars", "run_id")
_RUN_INDICATORS = _RUN_FEATURES + "," + _indicators("feat", "run_id") + """,
masked AS (
  SELECT ind.* REPLACE (
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'macd') THEN macd END AS macd,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'macd') THEN macds END AS macds,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'macd') THEN macdh END AS macdh,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'rsi_14') THEN rsi_14 END AS rsi_14,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'boll') THEN boll END AS boll,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'boll') THEN boll_ub END AS boll_ub,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'boll') THEN boll_lb END AS boll_lb,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'close_30_sma') THEN close_30_sma END
      AS close_30_sma,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'close_60_sma') THEN close_60_sma END
      AS close_60_sma,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'cci_20') THEN cci_20 END AS cci_20,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'stoch_k') THEN stoch_k END AS stoch_k,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'stoch_d') THEN stoch_d END AS stoch_d,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'adx') THEN dx END AS dx,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'adx') THEN adx END AS adx,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'adx') THEN adxr END AS adxr,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'wr_14') THEN wr_14 END AS wr_14,
    CASE WHEN f.indicators IS NULL OR list_contains(f.indicators, 'ema_20') THEN ema_20 END AS ema_20)
  FROM ind JOIN fetch_runs f ON ind.run_id = f.run_id
)"""

FEATURE_TABLE_SQL = _RUN_FEATURES + f"""
SELECT run_id, symbol, date, open, high, low, close, volume, {_FEATURE_NAMES} FROM feat"""

INDICATOR_TABLE_SQL = _RUN_INDICATORS + f"""
SELECT run_id, symbol, date, close, {_INDICATOR_NAMES} FROM masked"""

PUBLISHED_FEATURE_DATA_SQL = _RUN_FEATURES + f"""
SELECT run_id, symbol, date, close, volume, {_FEATURE_NAMES} FROM feat
WHERE run_id IN (SELECT run_id FROM plan2 WHERE survives)"""

PUBLISHED_TECHNICAL_INDICATORS_SQL = _RUN_INDICATORS + f"""
SELECT run_id, symbol, date, close, {_INDICATOR_NAMES} FROM masked
WHERE run_id IN (SELECT run_id FROM plan2 WHERE survives)"""

RESUME_RUN_DOWNLOADS_SQL = RUN_DOWNLOADS_SQL

# ---------------------------------------------------------------- analytics

WEEKLY_BARS_SQL = WITH_BASE + """
SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS week_start,
  (list(open ORDER BY date))[1] AS open, max(high) AS high, min(low) AS low,
  (list(close ORDER BY date DESC))[1] AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM cur GROUP BY ALL"""

MONTHLY_RETURNS_SQL = WITH_BASE + """,
m AS (SELECT symbol, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
        (list(close ORDER BY date DESC))[1] AS month_close FROM gated GROUP BY ALL)
SELECT symbol, year, month, month_close,
  CASE WHEN lag(month_close) OVER w <> 0 THEN month_close / lag(month_close) OVER w - 1 END AS monthly_return
FROM m WINDOW w AS (PARTITION BY symbol ORDER BY year, month)"""

YEARLY_SUMMARY_SQL = WITH_BASE + """,
y AS (SELECT symbol, CAST(year(date) AS BIGINT) AS year, (list(close ORDER BY date))[1] AS first_close,
        (list(close ORDER BY date DESC))[1] AS last_close, max(high) AS high, min(low) AS low,
        CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS n_bars FROM gated GROUP BY ALL)
SELECT *, CASE WHEN first_close <> 0 THEN last_close / first_close - 1 END AS year_return FROM y"""

MAX_DRAWDOWN_SQL = WITH_BASE + """,
d AS (SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
      FROM gated),
d2 AS (SELECT *, CASE WHEN peak = 0 THEN 0.0 ELSE 1 - close / peak END AS dd FROM d),
t AS (SELECT symbol, max(dd) AS max_drawdown FROM d2 GROUP BY symbol),
tr AS (SELECT t.symbol, t.max_drawdown, min(d2.date) AS trough_date FROM t JOIN d2
         ON d2.symbol = t.symbol AND d2.dd = t.max_drawdown GROUP BY ALL),
tp AS (SELECT tr.*, d2.peak AS tpeak FROM tr JOIN d2 ON d2.symbol = tr.symbol AND d2.date = tr.trough_date)
SELECT tp.symbol, tp.max_drawdown, min(d2.date) AS peak_date, tp.trough_date
FROM tp JOIN d2 ON d2.symbol = tp.symbol AND d2.date <= tp.trough_date AND d2.close = tp.tpeak
GROUP BY tp.symbol, tp.max_drawdown, tp.trough_date"""

TRADING_GAPS_SQL = WITH_BASE + """
SELECT symbol, prev_date, date, CAST(date - prev_date AS BIGINT) AS gap_days FROM (
  SELECT symbol, date, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date FROM cur)
WHERE date - prev_date > 4"""

PRICE_REVISIONS_SQL = WITH_BASE + """,
k AS (SELECT rb.*, f.requested_at FROM rb LEFT JOIN fetch_runs f ON rb.run_id = f.run_id),
p AS (SELECT symbol, date, count(*) AS n_runs,
        (list(close ORDER BY requested_at NULLS FIRST, run_id))[1] AS first_close,
        (list(close ORDER BY requested_at DESC NULLS LAST, run_id DESC))[1] AS last_close
      FROM k GROUP BY ALL HAVING count(*) >= 2)
SELECT *, CASE WHEN first_close <> 0 THEN last_close / first_close - 1 END AS rel_change,
  first_close IS DISTINCT FROM last_close AS changed FROM p"""

CORPORATE_ACTIONS_SQL = WITH_BASE + """
SELECT symbol, date,
  CASE WHEN dividends > 0 AND stock_splits > 0 THEN 'both' WHEN dividends > 0 THEN 'dividend' ELSE 'split' END AS kind,
  coalesce(dividends, 0.0) AS dividend, CASE WHEN stock_splits <> 0 THEN stock_splits END AS split_ratio, close
FROM cur WHERE dividends > 0 OR stock_splits > 0"""

SPLIT_ADJUSTED_CLOSE_SQL = WITH_BASE + """,
f AS (SELECT symbol, date, close, coalesce(product(CASE WHEN stock_splits > 0 THEN stock_splits END) OVER (
        PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS factor FROM cur)
SELECT symbol, date, close, factor, close / factor AS adj_close FROM f"""

SYMBOL_COVERAGE_SQL = WITH_BASE + """,
names AS (SELECT symbol FROM fetch_runs UNION SELECT symbol FROM tickers),
runs AS (SELECT symbol, count(*) AS n_runs,
           count(*) FILTER (WHERE run_id NOT IN (SELECT DISTINCT run_id FROM bars_raw)) AS n_empty_runs
         FROM fetch_runs GROUP BY symbol),
bars AS (SELECT c.symbol, count(*) AS n_current_bars, min(c.date) AS first_date, max(c.date) AS last_date,
           count(*) FILTER (WHERE t.symbol IS NOT NULL AND (c.date < t.first_trade OR c.date >= t.delisted))
             AS outside_listing
         FROM cur c LEFT JOIN tickers t ON c.symbol = t.symbol GROUP BY c.symbol)
SELECT n.symbol, CAST(coalesce(r.n_runs, 0) AS BIGINT) AS n_runs,
  CAST(coalesce(r.n_empty_runs, 0) AS BIGINT) AS n_empty_runs,
  CAST(coalesce(b.n_current_bars, 0) AS BIGINT) AS n_current_bars, b.first_date, b.last_date,
  t.symbol IS NOT NULL AS listed, CAST(coalesce(b.outside_listing, 0) AS BIGINT) AS outside_listing
FROM names n LEFT JOIN runs r ON n.symbol = r.symbol LEFT JOIN bars b ON n.symbol = b.symbol
  LEFT JOIN tickers t ON n.symbol = t.symbol"""

EXCHANGE_DAILY_SUMMARY_SQL = _GATED_FEATURES + """
SELECT t.exchange, f.date, count(*) AS n_symbols, CAST(sum(f.volume) AS BIGINT) AS total_volume,
  avg(f.daily_return) AS mean_return, stddev_samp(f.daily_return) AS stddev_return,
  median(f.daily_return) AS median_return
FROM feat f LEFT JOIN tickers t ON f.symbol = t.symbol GROUP BY t.exchange, f.date"""

CROSS_SECTION_RETURN_RANK_SQL = _GATED_FEATURES + """,
r AS (SELECT date, symbol, daily_return,
        CAST(rank() OVER (PARTITION BY date ORDER BY daily_return DESC) AS BIGINT) AS rank,
        count(*) OVER (PARTITION BY date) AS n_symbols
      FROM feat WHERE daily_return IS NOT NULL)
SELECT *, CASE WHEN n_symbols = 1 THEN 0.0 ELSE (rank - 1) / (n_symbols - 1) END AS pct FROM r"""

EXCHANGE_BREADTH_SQL = _GATED_FEATURES + """,
d AS (SELECT t.exchange, f.date, count(*) FILTER (WHERE f.daily_return > 0) AS n_up,
        count(*) FILTER (WHERE f.daily_return < 0) AS n_down, count(*) FILTER (WHERE f.daily_return = 0) AS n_flat
      FROM feat f LEFT JOIN tickers t ON f.symbol = t.symbol WHERE f.daily_return IS NOT NULL
      GROUP BY t.exchange, f.date)
SELECT exchange, date, n_up, n_down, n_flat, n_up + n_down + n_flat AS n_total,
  CAST(sum(n_up - n_down) OVER (PARTITION BY exchange ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS ad_line
FROM d"""

TOP_MOVERS_SQL = _GATED_FEATURES + """
SELECT date, position, symbol, daily_return FROM (
  SELECT date, symbol, daily_return,
    CAST(row_number() OVER (PARTITION BY date ORDER BY abs(daily_return) DESC, symbol ASC) AS BIGINT) AS position
  FROM feat WHERE daily_return IS NOT NULL)
WHERE position <= 5"""

ROLLING_BETA_TO_INDEX_SQL = _GATED_FEATURES + """,
idx AS (SELECT date, daily_return AS y FROM feat WHERE symbol = '^QIX' AND daily_return IS NOT NULL),
p AS (SELECT f.symbol, f.date, f.daily_return AS x, idx.y FROM feat f JOIN idx ON f.date = idx.date
      WHERE f.symbol <> '^QIX' AND f.daily_return IS NOT NULL)
SELECT symbol, date,
  CASE WHEN count(*) OVER w = 60 AND var_samp(y) OVER w > 1e-14 AND var_samp(x) OVER w > 1e-14 THEN covar_samp(x, y) OVER w / var_samp(y) OVER w END
    AS beta,
  CASE WHEN count(*) OVER w = 60 AND var_samp(y) OVER w > 1e-14 AND var_samp(x) OVER w > 1e-14
    THEN covar_samp(x, y) OVER w / sqrt(var_samp(x) OVER w * var_samp(y) OVER w) END AS corr
FROM p WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)"""

RETURN_CORRELATION_PAIRS_SQL = _GATED_FEATURES + """,
r AS (SELECT f.symbol, f.date, f.daily_return AS x, t.exchange FROM feat f JOIN tickers t ON f.symbol = t.symbol
      WHERE f.daily_return IS NOT NULL)
SELECT a.exchange, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_dates,
  CASE WHEN var_samp(a.x) > 1e-14 AND var_samp(b.x) > 1e-14 THEN corr(a.x, b.x) END AS corr
FROM r a JOIN r b ON a.exchange = b.exchange AND a.date = b.date AND a.symbol < b.symbol
GROUP BY a.exchange, a.symbol, b.symbol HAVING count(*) >= 250"""

# ---------------------------------------------------------------- signals over the indicator table

_SIDE = "CASE WHEN ({d}) > abs({s}) * 1e-13 THEN 1 WHEN ({d}) < -abs({s}) * 1e-13 THEN -1 WHEN ({d}) IS NOT NULL THEN 0 END"


def _crossing(fast: str, slow: str, scale: str, up: str, down: str) -> str:
    side = _SIDE.format(d=f"{fast} - {slow}", s=scale)
    return _GATED_INDICATORS + f""",
x AS (SELECT symbol, date, close, {side} AS s FROM ind),
x2 AS (SELECT *, lag(s) OVER (PARTITION BY symbol ORDER BY date) AS ps FROM x)
SELECT symbol, date, CASE WHEN ps <= 0 AND s > 0 THEN '{up}' ELSE '{down}' END AS signal, close FROM x2
WHERE (ps <= 0 AND s > 0) OR (ps >= 0 AND s < 0)"""


MACD_CROSSOVERS_SQL = _crossing("macd", "macds", "close", "bullish", "bearish")
SMA_CROSSOVERS_SQL = _crossing("close_30_sma", "close_60_sma", "close", "golden", "death")
STOCHASTIC_CROSSOVERS_SQL = _crossing("stoch_k", "stoch_d", "100.0", "bullish", "bearish")

BOLLINGER_BREAKOUTS_SQL = _GATED_INDICATORS + f"""
SELECT symbol, date, CASE WHEN {_SIDE.format(d='close - boll_ub', s='close')} > 0 THEN 'above' ELSE 'below' END
    AS side, close, boll_ub, boll_lb, CASE WHEN boll <> 0 THEN (boll_ub - boll_lb) / boll END AS width
FROM ind WHERE boll_ub IS NOT NULL AND boll_lb IS NOT NULL
  AND ({_SIDE.format(d='close - boll_ub', s='close')} > 0 OR {_SIDE.format(d='close - boll_lb', s='close')} < 0)"""

TREND_STRENGTH_BY_YEAR_SQL = _GATED_INDICATORS + """
SELECT symbol, CAST(year(date) AS BIGINT) AS year, count(*) AS n_bars, avg(adx) AS mean_adx,
  count(*) FILTER (WHERE adx >= 25) AS trend_days, max(adx) AS max_adx
FROM ind GROUP BY ALL"""

VOLUME_SPIKES_SQL = _GATED_INDICATORS + """,
v AS (SELECT symbol, date, volume, CASE WHEN count(volume) OVER w = 10 THEN avg(volume) OVER w END AS prior_mean
      FROM ind WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT symbol, date, volume, prior_mean, volume / prior_mean AS ratio FROM v
WHERE volume IS NOT NULL AND prior_mean > 0 AND volume >= 3 * prior_mean"""

RSI_ZONES_SQL = _GATED_INDICATORS + """,
z AS (SELECT symbol, date, rsi_14, CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold'
        WHEN rsi_14 IS NOT NULL THEN 'neutral' END AS zone FROM ind),
z2 AS (SELECT *, CASE WHEN zone IS NOT DISTINCT FROM lag(zone) OVER (PARTITION BY symbol ORDER BY date)
        THEN 0 ELSE 1 END AS chg FROM z),
z3 AS (SELECT *, sum(chg) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM z2),
z4 AS (SELECT *, row_number() OVER (PARTITION BY symbol, run ORDER BY date) AS len,
        max(date) OVER (PARTITION BY symbol) AS last FROM z3)
SELECT symbol, date, rsi_14, zone, CASE WHEN zone IS NOT NULL THEN CAST(len AS BIGINT) END AS days_in_zone
FROM z4 WHERE date = last"""

SMA_CROSSOVER_BACKTEST_SQL = _GATED_INDICATORS + f""",
b AS (SELECT symbol, date, daily_return,
        CAST(coalesce(lag(CASE WHEN {_SIDE.format(d='close_30_sma - close_60_sma', s='close')} > 0 THEN 1 ELSE 0 END)
          OVER (PARTITION BY symbol ORDER BY date), 0) AS INTEGER) AS position FROM ind),
b2 AS (SELECT *, position * coalesce(daily_return, 0.0) AS strategy_return FROM b)
SELECT symbol, date, position, strategy_return,
  exp(sum(ln(1 + strategy_return)) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)) AS equity
FROM b2"""

LATE_BAR_REPORT_SQL = """
WITH rows AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(substr(bar_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d')::DATE END AS date
  FROM bars_raw),
v AS (SELECT * FROM rows WHERE date IS NOT NULL),
marked AS (
  SELECT v.run_id, v.date, (SELECT max(o.date) FROM v o WHERE o.symbol = v.symbol AND o.received_at < v.received_at)
    AS seen FROM v)
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE seen > date) AS n_late,
  CAST(coalesce(max(CASE WHEN seen > date THEN seen - date END), 0) AS BIGINT) AS max_lateness_days
FROM marked GROUP BY run_id"""

# ---------------------------------------------------------------- streams and sinks

STREAM_CURRENT_BARS_SQL = WITH_BASE + """
SELECT symbol, date, run_id, open, high, low, close, volume FROM cur"""

STREAM_FEATURE_TABLE_SQL = _GATED_FEATURES + """
SELECT symbol, date, close, close_lag_1, close_rolling_mean, close_rolling_std, volume_rolling_mean, daily_return
FROM feat"""

WAREHOUSE_SCHEMA_SQL = """
SELECT run_id, symbol, start_date, end_date, requested_at, CAST(to_json(header) AS VARCHAR) AS header,
  CAST(to_json(indicators) AS VARCHAR) AS indicators, write_disposition, CAST(chunk_size AS BIGINT) AS chunk_size
FROM fetch_runs"""

SNAPSHOT_RUNS_CSV_SQL = _RUN_STATUS + """,
latest AS (SELECT symbol, (list(run_id ORDER BY requested_at DESC, run_id DESC))[1] AS run_id FROM status
           WHERE status IN ('ok', 'bad_date', 'missing_close') GROUP BY symbol),
rows AS (SELECT DISTINCT b.* FROM bars_raw b JOIN latest l ON b.run_id = l.run_id)
SELECT symbol, run_id, bar_date AS date,
  CASE WHEN NOT isfinite(open) AND NOT isinf(open) THEN NULL ELSE open END AS open,
  CASE WHEN NOT isfinite(high) AND NOT isinf(high) THEN NULL ELSE high END AS high,
  CASE WHEN NOT isfinite(low) AND NOT isinf(low) THEN NULL ELSE low END AS low,
  CASE WHEN NOT isfinite(close) AND NOT isinf(close) THEN NULL ELSE close END AS close,
  volume, dividends, stock_splits
FROM rows"""

WRITE_CHUNKED_SQL = WITH_BASE + """
SELECT symbol, count(*) AS n_rows, CAST(ceil(count(*) / 5000.0) AS BIGINT) AS n_files,
  CAST(least(count(*), 5000) AS BIGINT) AS max_file_rows
FROM cur GROUP BY symbol"""

# Shared opening clauses, for reference SQL of jobs built on these tables.
CURRENT_BARS_CTE = WITH_BASE
GATED_FEATURES_CTE = _GATED_FEATURES
GATED_INDICATORS_CTE = _GATED_INDICATORS

INGEST_QUARANTINE_SQL = """
SELECT *, CASE WHEN bar_date IS NULL THEN 'null_bar_date' ELSE 'invalid_bar_date' END AS reason FROM bars_raw
WHERE NOT coalesce(regexp_full_match(substr(bar_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false)"""

INGEST_COUNTS_SQL = WITH_BASE + """,
d AS (SELECT run_id, date, count(*) AS n FROM raw GROUP BY ALL)
SELECT run_id, sum(n) AS n_read, count(*) FILTER (WHERE date IS NOT NULL) AS n_kept,
  coalesce(sum(n) FILTER (WHERE date IS NULL), 0) AS n_quarantined,
  coalesce(sum(n - 1) FILTER (WHERE date IS NOT NULL), 0) AS n_collapsed
FROM d GROUP BY run_id"""

PUBLISHED_TABLE_AUDIT_SQL = _RUN_FEATURES + """,
pub AS (SELECT symbol, date, close, volume FROM feat WHERE run_id IN (SELECT run_id FROM plan2 WHERE survives)),
bars AS (SELECT symbol, count(*) AS n_current FROM cur GROUP BY symbol),
missing AS (SELECT symbol, count(*) AS n FROM cur ANTI JOIN pub USING (symbol, date) GROUP BY symbol),
held AS (SELECT p.symbol, count(*) AS n, count(*) - count(DISTINCT p.date) AS n_repeated,
           count(*) FILTER (c.close IS DISTINCT FROM p.close OR c.volume IS DISTINCT FROM p.volume) AS n_outdated
         FROM pub p JOIN cur c ON p.symbol = c.symbol AND p.date = c.date GROUP BY p.symbol)
SELECT symbol, n_current, coalesce(held.n, 0) AS n_published, coalesce(missing.n, 0) AS n_missing,
  coalesce(n_repeated, 0) AS n_repeated, coalesce(n_outdated, 0) AS n_outdated,
  coalesce(missing.n, 0) + coalesce(n_repeated, 0) + coalesce(n_outdated, 0) = 0 AS in_sync
FROM bars LEFT JOIN missing USING (symbol) LEFT JOIN held USING (symbol)"""

MOMENTUM_PORTFOLIO_SQL = WITH_BASE + """,
adjusted AS (SELECT symbol, date, close / coalesce(product(CASE WHEN stock_splits > 0 THEN stock_splits END) OVER (
    PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS adj FROM gated),
closes AS (SELECT exchange, symbol, year(date) * 12 + month(date) - 1 AS m, arg_max(adj, date) AS v
           FROM adjusted JOIN tickers USING (symbol) GROUP BY ALL),
eligible AS (SELECT a.exchange, a.symbol, a.m + 1 AS m, a.v AS last, a.v / b.v AS momentum
             FROM closes a JOIN closes b ON a.symbol = b.symbol AND b.m = a.m - 12
             WHERE a.v > 0 AND b.v > 0 AND (a.exchange, a.m + 1) IN (SELECT (exchange, m) FROM closes)),
placed AS (SELECT *, count(*) OVER (PARTITION BY exchange, m) AS n,
             row_number() OVER (PARTITION BY exchange, m ORDER BY momentum DESC, symbol) AS place FROM eligible),
months AS (SELECT p.exchange, p.m, any_value(p.n) AS n_eligible, count(*) AS n_held, avg(coalesce(c.v / p.last - 1, 0)) AS r
           FROM placed p LEFT JOIN closes c ON p.symbol = c.symbol AND p.m = c.m WHERE place <= ceil(n / 5) GROUP BY p.exchange, p.m)
SELECT exchange, CAST(m // 12 AS BIGINT) AS year, CAST(m % 12 + 1 AS BIGINT) AS month, n_eligible, n_held, r AS portfolio_return,
  product(1 + r) OVER (PARTITION BY exchange ORDER BY m) AS equity FROM months"""

PREDICTIVE_POWER_SQL = f"""
WITH ind AS ({ADJUSTED_INDICATOR_TABLE_SQL}),
future AS (SELECT date, lead(daily_return) OVER (PARTITION BY symbol ORDER BY date) AS target,
             daily_return, rsi_14, cci_20, stoch_k, stoch_d, dx, adx, adxr FROM ind),
pairs AS (SELECT date, indicator, round_even(value * 1e6, 0) AS x, round_even(target * 1e6, 0) AS y
          FROM (UNPIVOT future ON daily_return, rsi_14, cci_20, stoch_k, stoch_d, dx, adx, adxr INTO NAME indicator VALUE value)
          WHERE target IS NOT NULL),
ranks AS (SELECT indicator, date,
            rank() OVER (PARTITION BY indicator, date ORDER BY x) + count(*) OVER (PARTITION BY indicator, date, x) / 2.0 AS rx,
            rank() OVER (PARTITION BY indicator, date ORDER BY y) + count(*) OVER (PARTITION BY indicator, date, y) / 2.0 AS ry FROM pairs),
days AS (SELECT indicator, date, CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS ic
         FROM ranks GROUP BY indicator, date HAVING count(*) >= 5)
SELECT indicator, CAST(year(date) AS BIGINT) AS year, count(ic) AS n_days, avg(ic) AS mean_ic, stddev_samp(ic) AS stddev_ic
FROM days WHERE ic IS NOT NULL GROUP BY ALL"""
