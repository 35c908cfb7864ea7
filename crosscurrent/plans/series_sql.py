"""DuckDB reference SQL for the single-series queries."""

from crosscurrent.plans.shared_sql import (
    BARS,
    MEASURES,
    SERIES,
    calendar,
    sample_stddev,
    in_usd,
    with_rates,
)

SERIES_DATE_BOUNDS = f"""WITH {SERIES}
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(DISTINCT source_date) AS n_bars,
    count(*) FILTER (source_date < trade_date) AS n_missing_days,
    max(trade_date - source_date) AS longest_gap
FROM series GROUP BY ticker"""

CALENDAR_WITH_GAPS = f"""WITH {BARS}
SELECT ticker, trade_date, quote_id IS NOT NULL AS has_bar, {MEASURES}
FROM {calendar("bars")} LEFT JOIN bars USING (ticker, trade_date)"""

FILL_CALENDAR_DAYS = (
    f"WITH {SERIES} SELECT ticker, trade_date, source_date, {MEASURES} FROM series"
)

_LATEST_FINITE_MEASURES = " ".join(
    f"""ASOF LEFT JOIN (
        SELECT ticker, trade_date, {name}::DOUBLE AS {name} FROM quotes
        WHERE isfinite({name}::DOUBLE) QUALIFY row_number() OVER (
            PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, quote_id DESC) = 1
    ) {name}s ON d.ticker = {name}s.ticker AND d.trade_date >= {name}s.trade_date"""
    for name in MEASURES.split(", ")
)

FILL_FIELDS_FORWARD = f"""WITH quotes AS (SELECT *, quote_ts::DATE AS trade_date FROM feed_quotes)
SELECT d.ticker, d.trade_date, {MEASURES} FROM {calendar("quotes")} d {_LATEST_FINITE_MEASURES}"""

NORMALIZE_FX_QUOTES = f"""WITH quotes AS (SELECT *, rate_ts::DATE AS trade_date FROM fx_quotes)
SELECT currency, trade_date AS rate_date, fx_open, fx_high, fx_low, fx_close
FROM {with_rates(calendar("quotes", "currency"))}"""

FX_RATES_AS_OF = f"""WITH {BARS},
foreign_bars AS (SELECT * FROM bars JOIN series_catalog USING (ticker) WHERE currency <> 'USD')
SELECT ticker, trade_date, currency, fx_open, fx_high, fx_low, fx_close,
    (trade_date - fx_close_date)::INT AS close_age_days
FROM {with_rates("foreign_bars")}"""

CONVERT_LOCAL_TO_USD = f"""WITH {SERIES}
SELECT ticker, trade_date, converted, {MEASURES} FROM {in_usd("series")}"""

CURRENCY_RETURN_SPLIT = f"""WITH {SERIES},
local_series AS (
    SELECT * FROM series JOIN series_catalog USING (ticker)
    WHERE market_group = 'local' AND currency <> 'USD'),
years AS (
    SELECT ticker, year(trade_date)::INT AS year, count(*) AS n_days,
        arg_min([close_px, fx_close, close_px * fx_close], trade_date) AS a,
        arg_max([close_px, fx_close, close_px * fx_close], trade_date) AS b
    FROM {with_rates("local_series")} WHERE close_px > 0 AND fx_close > 0 GROUP BY ALL)
SELECT ticker, year, n_days, (b[1] - a[1]) / a[1] AS local_return,
    (b[2] - a[2]) / a[2] AS fx_return, (b[3] - a[3]) / a[3] AS usd_return
FROM years"""

MINMAX_SCALE = f"""WITH {SERIES}
SELECT ticker, trade_date, scaled_open, scaled_high, scaled_low, scaled_close, scaled_volume
FROM scaled"""

DESCRIBE_SERIES = f"""WITH {SERIES}
SELECT ticker, field, is_scaled, count(*) AS n_values, avg(x) AS mean_value,
    {sample_stddev("x")} AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, unnest([false, true]) AS is_scaled, unnest([raw_value, scaled_value]) AS x
      FROM series_fields)
GROUP BY ALL"""

CALENDAR_RETURN_PROFILE = f"""WITH {SERIES}
SELECT ticker, period, period_value, count(*) AS n_returns, avg(daily_return) AS mean_return,
    {sample_stddev("daily_return")} AS stddev_return
FROM (SELECT *, unnest(['year', 'month', 'day_of_week']) AS period,
        unnest([year(trade_date), month(trade_date), dayofweek(trade_date) + 1])::INT
            AS period_value
      FROM series_returns WHERE daily_return IS NOT NULL)
GROUP BY ALL"""

ROLLING_RETURN_VOLATILITY = f"""WITH {SERIES}
SELECT ticker, trade_date,
    if(count(daily_return) OVER w = 30, {sample_stddev("daily_return", "OVER w")}, NULL) AS volatility
FROM series_returns WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 29 PRECEDING)"""
