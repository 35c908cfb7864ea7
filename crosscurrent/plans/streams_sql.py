"""DuckDB reference SQL for the streaming jobs' final tables, computed in batch over the full input."""

from crosscurrent.plans.shared_sql import (
    BARS,
    IS_COMPLETE_QUOTE,
    MEASURES,
    RAW_LINES,
    SERIES,
    sample_stddev,
    in_usd,
)

STREAM_LATEST_BARS = f"WITH {BARS} SELECT * FROM bars"

STREAM_DAILY_RETURNS = f"""WITH {SERIES}
SELECT ticker, trade_date, close_px, daily_return FROM series_returns"""

STREAM_CURRENT_VOLATILITY = f"""WITH {SERIES},
ends AS (SELECT ticker, max(trade_date) AS last_date FROM bars GROUP BY ticker)
SELECT ticker, last_date, arg_max(close_px, trade_date) AS last_close,
    if(count(daily_return) = 30, {sample_stddev("daily_return")}, NULL) AS volatility
FROM series_returns JOIN ends USING (ticker) WHERE trade_date > last_date - 30 GROUP BY ALL"""

STREAM_FEED_MONITOR = f"""
SELECT fetched_at::DATE AS fetch_date, count(*) AS n_rows,
    count(*) FILTER (NOT {IS_COMPLETE_QUOTE}) AS n_incomplete,
    count(*) FILTER (fetched_at::DATE > quote_ts::DATE) AS n_late,
    max(fetched_at::DATE - quote_ts::DATE)::INT AS max_delay_days
FROM feed_quotes GROUP BY ALL"""

STREAM_USD_QUOTES = f"""WITH quotes AS (
    SELECT DISTINCT quote_id, ticker, quote_ts::DATE AS trade_date, open_px, high_px, low_px,
        close_px, volume::DOUBLE AS volume
    FROM feed_quotes WHERE {IS_COMPLETE_QUOTE})
SELECT quote_id, ticker, trade_date, {MEASURES} FROM {in_usd("quotes")} WHERE converted"""

STREAM_RAW_FILE_INTAKE = (
    f"WITH {RAW_LINES} SELECT * EXCLUDE (landed_at) FROM valid_lines"
)
