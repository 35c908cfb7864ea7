"""Reference DuckDB SQL for the data quality checks."""

from crosscurrent.plans.shared_sql import BARS

PRICE_ANOMALIES = f"""WITH {BARS},
neighboured AS (
    SELECT *, lag(close_px) OVER w AS previous_close, lead(close_px) OVER w AS next_close
    FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
SELECT * FROM (
    SELECT ticker, trade_date, unnest([
        if(close_px <= 0, 'non_positive_close', NULL),
        if(close_px > 0 AND previous_close > 0 AND next_close > 0
            AND (close_px > 2 * previous_close AND close_px > 2 * next_close
                OR close_px < previous_close / 2 AND close_px < next_close / 2), 'spike', NULL),
        if(high_px < low_px, 'inverted_range', NULL),
        if(close_px > 0 AND (close_px - high_px) * (close_px - low_px) > 0,
            'close_outside_range', NULL)]) AS anomaly,
        close_px, previous_close, next_close
    FROM neighboured)
WHERE anomaly IS NOT NULL"""

UNIT_ROOT_TESTS = f"""WITH {BARS},
bar_returns AS (
    SELECT *, (close_px - lag(close_px) OVER w) / nullif(lag(close_px) OVER w, 0) AS daily_return
    FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
steps AS (
    SELECT ticker, measure, lag(v) OVER (PARTITION BY ticker, measure ORDER BY trade_date) AS x,
        v - x AS y
    FROM (SELECT ticker, trade_date, unnest(['close_px', 'daily_return']) AS measure,
            unnest([close_px, daily_return]) AS v FROM bar_returns))
SELECT ticker, measure, count(*) AS nobs,
    if(nobs > 2 AND min(x) < max(x) AND min(y) < max(y) AND regr_r2(y, x) < 1 - 1e-12,
        regr_slope(y, x) / sqrt(var_pop(y) * (1 - regr_r2(y, x)) / (nobs - 2) / var_pop(x)),
        NULL) AS t_stat,
    -2.8621e0 - 2.738e0 / nobs - 8.36e0 / nobs / nobs AS critical_value,
    t_stat < critical_value AS stationary
FROM steps WHERE y IS NOT NULL GROUP BY ticker, measure"""
