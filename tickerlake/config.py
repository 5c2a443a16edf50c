"""Names and defaults shared by the whole library."""

# Raw header names a download must carry, in the order they are checked.
REQUIRED_RAW_COLUMNS = ["Close", "Volume", "Low", "High"]

# Columns the indicator step needs after renaming to lower case.
INDICATOR_INPUT_COLUMNS = ["close", "low", "high"]

# The eleven indicator names a run may request, in the default request order.
DEFAULT_INDICATORS = [
    "macd", "rsi_14", "boll", "close_30_sma", "close_60_sma",
    "cci_20", "stoch_k", "stoch_d", "adx", "wr_14", "ema_20",
]

# Output columns produced by each indicator name (side columns included).
INDICATOR_OUTPUTS = {
    "macd": ["macd", "macds", "macdh"],
    "rsi_14": ["rsi_14"],
    "boll": ["boll", "boll_ub", "boll_lb"],
    "close_30_sma": ["close_30_sma"],
    "close_60_sma": ["close_60_sma"],
    "cci_20": ["cci_20"],
    "stoch_k": ["stoch_k"],
    "stoch_d": ["stoch_d"],
    "adx": ["dx", "adx", "adxr"],
    "wr_14": ["wr_14"],
    "ema_20": ["ema_20"],
}

# Indicator table column order after the rolling extremes.
INDICATOR_COLUMNS = [
    "macd", "macds", "macdh", "rsi_14", "boll", "boll_ub", "boll_lb",
    "close_30_sma", "close_60_sma", "cci_20", "stoch_k", "stoch_d",
    "dx", "adx", "adxr", "wr_14", "ema_20",
]

# Write dispositions a download run may ask for; NULL means truncate.
WRITE_TRUNCATE = "WRITE_TRUNCATE"
WRITE_APPEND = "WRITE_APPEND"
WRITE_EMPTY = "WRITE_EMPTY"

# Most rows per written file when a run does not say.
DEFAULT_CHUNK_SIZE = 5000

# Feature parameters of the feature table.
LAG_DAYS = 5
ROLLING_WINDOW = 10

# Symbol of the market index the beta of every other symbol is measured against.
INDEX_SYMBOL = "^QIX"
