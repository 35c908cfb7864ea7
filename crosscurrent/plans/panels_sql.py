"""Reference DuckDB SQL for the panel queries."""

from crosscurrent.plans.shared_sql import MEASURES, PANELS, sample_stddev

STUDY_COVERAGE = f"""WITH {PANELS},
lengths AS (SELECT ticker, count(*) AS length FROM series GROUP BY ticker),
listed AS (
    SELECT study_id, count(*)::INT AS n_members, (count(*) - count(length))::INT AS n_missing,
        coalesce(max(length) FILTER (is_target), 0) AS target_days
    FROM members LEFT JOIN lengths USING (ticker) GROUP BY study_id),
aligned AS (
    SELECT study_id, min(trade_date) AS first_date, max(trade_date) AS last_date,
        count(DISTINCT trade_date) AS n_days
    FROM studies LEFT JOIN panel USING (study_id) GROUP BY study_id)
SELECT * EXCLUDE (target_days), target_days - n_days AS target_days_lost
FROM listed JOIN aligned USING (study_id)"""

ALIGN_STUDY_PANEL = f"""WITH {PANELS}
SELECT study_id, ticker, trade_date, is_target, {MEASURES} FROM panel"""

FIELD_TRENDS = f"""WITH {PANELS}
SELECT study_id, field, ticker, trade_date, raw_value, scaled_value
FROM panel JOIN series_fields USING (ticker, trade_date)"""

DAILY_RETURNS = f"""WITH {PANELS}
SELECT study_id, ticker, trade_date, daily_return FROM panel_returns"""

PREVIEW_RETURNS = f"""WITH {PANELS}
SELECT study_id, ticker,
    (row_number() OVER (PARTITION BY study_id, ticker ORDER BY trade_date))::INT AS position,
    trade_date, close_px, daily_return
FROM panel_returns QUALIFY position <= 5"""

MODEL_RETURNS = f"""WITH {PANELS}
SELECT study_id, ticker, trade_date, 300 * daily_return AS scaled_return
FROM panel_returns QUALIFY trade_date > min(trade_date) OVER (PARTITION BY study_id)"""

TARGET_DRIVER_PAIRS = (
    f"WITH {PANELS} SELECT * EXCLUDE (driver_close, target_close) FROM pairs"
)

DESCRIBE_RETURNS = f"""WITH {PANELS}
SELECT study_id, ticker, count(daily_return) AS n_values, avg(daily_return) AS mean_value,
    {sample_stddev("daily_return")} AS stddev_value, min(daily_return) AS min_value,
    max(daily_return) AS max_value
FROM panel_returns GROUP BY ALL"""

PANEL_SUMMARY_STATS = f"""WITH {PANELS},
centred AS (
    SELECT study_id, ticker, field, raw_value AS x,
        x - favg(x) OVER (PARTITION BY study_id, ticker, field) AS d
    FROM panel JOIN series_fields USING (ticker, trade_date))
SELECT study_id, ticker, field, avg(x) AS mean_value, {sample_stddev("x")} AS stddev_value,
    min(x) AS min_value, max(x) AS max_value,
    if(min(x) < max(x), avg(d * d * d) / pow(avg(d * d), 1.5), NULL) AS skew_value
FROM centred GROUP BY ALL"""

RETURN_HISTOGRAM = f"""WITH {PANELS},
binned AS (
    SELECT study_id, ticker, min(daily_return) OVER w AS lo, max(daily_return) OVER w AS hi,
        if(lo = hi, 1, least(50, 1 + floor(50 * (daily_return - lo) / (hi - lo))))::INT AS bin
    FROM panel_returns WHERE daily_return IS NOT NULL WINDOW w AS (PARTITION BY study_id, ticker))
SELECT study_id, ticker, bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_low,
    lo + bin * (hi - lo) / 50 AS bin_high, count(*) AS n_returns
FROM binned GROUP BY ALL"""

_ROLLING_DEVIATIONS = ", ".join(
    f"if(count(*) OVER w = 700, {sample_stddev(name, 'OVER w')}, NULL) AS {name.partition('_')[0]}_std"
    for name in MEASURES.split(", ")
)

ROLLING_LEVEL_VOLATILITY = f"""WITH {PANELS}
SELECT study_id, ticker, trade_date, {_ROLLING_DEVIATIONS}
FROM panel WINDOW w AS (PARTITION BY study_id, ticker ORDER BY trade_date ROWS 699 PRECEDING)"""
