"""Reference DuckDB SQL for the quote queries."""

from crosscurrent.plans.shared_sql import (
    BARS,
    IS_COMPLETE_QUOTE,
    MEASURES,
    SERIES,
    TEXT_BARS,
    forward_filled,
    latest_bars,
)

_FIRST_BARS = "first_bars AS ({})".format(latest_bars("fetched_at < '2023-01-01'"))

PARSE_VENDOR_DATES = (
    f"WITH {TEXT_BARS} SELECT row_id, date_text, trade_date FROM text_rows"
)

PARSE_MAGNITUDES = f"WITH {TEXT_BARS} SELECT row_id, {MEASURES} FROM text_rows"

CLEAN_TEXT_QUOTES = f"WITH {TEXT_BARS} SELECT * FROM text_bars"

CLEAN_FEED_QUOTES = f"""WITH {BARS},
versions AS (
    SELECT ticker, quote_ts::DATE AS trade_date, count(DISTINCT quote_id) AS n_versions
    FROM feed_quotes WHERE {IS_COMPLETE_QUOTE} GROUP BY ALL)
SELECT * EXCLUDE (fetched_at) FROM bars JOIN versions USING (ticker, trade_date)"""

FEED_QUALITY_REPORT = f"""WITH days AS (
    SELECT ticker, quote_ts::DATE AS day, count(*) AS n_rows, count(DISTINCT quote_id) AS n_ids,
        count(DISTINCT quote_id) FILTER (NOT {IS_COMPLETE_QUOTE}) AS n_incomplete,
        count(DISTINCT quote_id) FILTER ({IS_COMPLETE_QUOTE} AND high_px < low_px) AS n_inverted,
        count(DISTINCT close_px) FILTER ({IS_COMPLETE_QUOTE}) AS n_closes
    FROM feed_quotes GROUP BY ALL)
SELECT ticker, count(display_name) > 0 AS catalogued, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
    coalesce(sum(n_rows - n_ids), 0)::BIGINT AS n_repeats,
    coalesce(sum(n_incomplete), 0)::BIGINT AS n_incomplete,
    coalesce(sum(n_inverted), 0)::BIGINT AS n_inverted, count(day) AS n_days,
    count(*) FILTER (n_closes = 0) AS n_lost_days,
    count(*) FILTER (n_closes > 1) AS n_conflict_days
FROM days FULL JOIN series_catalog USING (ticker) GROUP BY ticker"""

MERGE_VENDOR_HISTORY = f"""WITH {BARS}, {TEXT_BARS}
SELECT ticker, trade_date, {MEASURES}, 'feed' AS source FROM bars
UNION ALL
SELECT ticker, trade_date, {MEASURES}, 'text'
FROM text_bars ANTI JOIN bars USING (ticker, trade_date)"""

RECONCILE_VENDORS = f"""WITH {BARS}, {TEXT_BARS}
SELECT ticker, count(f.close_px + t.close_px) AS n_both,
    count(*) FILTER (t.close_px IS NULL) AS n_feed_only,
    count(*) FILTER (f.close_px IS NULL) AS n_text_only,
    count(*) FILTER (abs(f.close_px - t.close_px) > 0.005) AS n_differing,
    max(abs(f.close_px - t.close_px)) AS max_difference
FROM bars f FULL JOIN text_bars t USING (ticker, trade_date) GROUP BY ticker"""

UPSERT_LATE_QUOTES = f"""WITH {BARS}, {_FIRST_BARS}
SELECT b.* EXCLUDE (fetched_at), CASE WHEN f.quote_id IS NULL THEN 'inserted'
    WHEN f.quote_id <> b.quote_id THEN 'updated' ELSE 'kept' END AS action
FROM bars b LEFT JOIN first_bars f USING (ticker, trade_date)"""

REFRESH_FILLED_SERIES = f"""WITH {SERIES}, {_FIRST_BARS},
stored AS (SELECT ticker, trade_date, [{MEASURES}] AS earlier FROM ({forward_filled("first_bars")}))
SELECT ticker, trade_date, if(earlier IS NULL, 'added', 'revised') AS change, {MEASURES},
    earlier[4] AS old_close_px
FROM series LEFT JOIN stored USING (ticker, trade_date)
WHERE earlier IS DISTINCT FROM [{MEASURES}]"""
