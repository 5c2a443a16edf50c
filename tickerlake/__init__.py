"""tickerlake: daily price-bar features and technical indicators on Spark.

The library turns raw downloaded price bars (many symbols, many download runs,
duplicated and revised deliveries) into a current bar table, a feature table
(lags, rolling statistics, calendar parts, daily return) and an indicator table
(MACD, RSI, Bollinger Bands, CCI, stochastics, ADX, Williams %R, EMA), and
publishes them per symbol.  Every transform is a plain ``DataFrame -> DataFrame``
function built on Spark window functions and aggregates, so Catalyst plans the
whole job and the work spreads over symbols.
"""

__version__ = "0.1.0"
