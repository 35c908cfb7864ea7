"""Column names shared by all tables in the library."""

PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume")

# Report field names and derived columns, in the same order as MEASURE_COLUMNS.
OHLCV_FIELDS = ("open", "high", "low", "close", "volume")
SCALED_COLUMNS = tuple(f"scaled_{field}" for field in OHLCV_FIELDS)
FX_RATE_COLUMNS = ("fx_open", "fx_high", "fx_low", "fx_close")

# A bar is keyed by series and date. The row with the highest BAR_VERSION is the current version.
BAR_KEY = ("ticker", "trade_date")
BAR_VERSION = ("fetched_at", "quote_id")

CSV_SUFFIX = ".csv"

# Canonical CSV header for each bar column.
CSV_HEADERS = {
    "trade_date": "Date",
    "open_px": "Open",
    "high_px": "High",
    "low_px": "Low",
    "close_px": "Close",
    "volume": "Volume",
}
