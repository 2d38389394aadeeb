"""Column names and fixed values shared by the jobs."""

from __future__ import annotations

# Bar columns in the order of a landed bar history line after the date.
PRICE_COLUMNS = ["open", "high", "low", "close", "base_volume", "quote_volume", "vwap"]
BAR_COLUMNS = ["market_id", "dt", *PRICE_COLUMNS, "weekday"]

# Weighted price that exchanges write for a day without trades; read as null.
NO_TRADE_VWAP = 1.7976931348623157e308

# Outside factors attached to the daily bars, and the columns that can have gaps.
FEED_COLUMNS = ["interest", "alt_txns", "alt_price"]
PANEL_COLUMNS = [*BAR_COLUMNS, *FEED_COLUMNS]

# Chain whose activity serves as the outside factor by default.
DEFAULT_FACTOR_CHAIN = "kovadin-main"

# Factors rank-correlated with the close, in report order.
CORRELATION_FACTORS = ["base_volume", "high", "low", "open", "interest", "alt_price", "alt_txns", "close"]

# Columns of the all-pairs rank correlation matrix.
MATRIX_COLUMNS = ["open", "high", "low", "close", "base_volume", "quote_volume", "vwap", "interest", "alt_txns", "alt_price"]

# Candidate model inputs screened by their rank correlation with the close.
FEATURE_CANDIDATES = ["base_volume", "quote_volume", "vwap", "weekday", "open", "high", "low", "interest", "alt_txns", "alt_price"]

# Label and same-day features of the price models.
LABEL = "close"
MODEL_FEATURES = ["base_volume", "quote_volume", "vwap", "weekday"]

# Display scaling of the factor-against-close charts: (multiplier, divisor).
DISPLAY_SCALES = {
    "base_volume": (1.0, 10.0),
    "high": (1.0, 1.0),
    "low": (1.0, 1.0),
    "open": (1.0, 1.0),
    "interest": (60.0, 1.0),
    "alt_price": (10.0, 1.0),
    "alt_txns": (1.0, 20.0),
}
OVERLAY_FACTORS = ["base_volume", "high", "low", "open", "interest", "alt_price", "alt_txns"]

# Hash split of examples into training and test rows.
SPLIT_SEED = 42
TRAIN_SHARE = 0.8

# Random forest of the price model.
FOREST_PARAMS = dict(numTrees=8, maxDepth=30, maxBins=32, impurity="variance", featureSubsetStrategy="onethird", seed=42)
# Boosted trees of the price model.
BOOSTED_PARAMS = dict(maxIter=3, maxDepth=3, maxBins=32, stepSize=0.1, lossType="squared", seed=42)

# Trade messages later than this after the trade are reported as late.
LATE_AFTER_SECONDS = 600
# Streams accept a message up to this long after its trade.
STREAM_LATENESS_SECONDS = 4 * 86_400
