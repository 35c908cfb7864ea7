"""Reference DuckDB SQL for the exact correlation queries."""

from crosscurrent.plans.shared_sql import PANELS, SERIES, pearson

CLOSE_CORRELATION_MATRIX = f"""WITH {PANELS},
closes AS (
    SELECT study_id, ticker, trade_date, scaled_close
    FROM panel JOIN scaled USING (ticker, trade_date))
SELECT study_id, a.ticker AS ticker_a, b.ticker AS ticker_b,
    if(a.ticker = b.ticker, 1, {pearson("a.scaled_close", "b.scaled_close")}) AS correlation
FROM closes a JOIN closes b USING (study_id, trade_date) GROUP BY study_id, a.ticker, b.ticker"""

PAIR_RETURN_CORRELATIONS = f"""WITH {PANELS},
met AS (
    SELECT DISTINCT a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM members a JOIN members b USING (study_id) WHERE a.ticker < b.ticker),
days AS (
    SELECT ticker_a, ticker_b, a.daily_return AS x, b.daily_return AS y
    FROM met JOIN series_returns a ON a.ticker = ticker_a
    JOIN series_returns b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
    WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT ticker_a, ticker_b, count(x) AS n_days, {pearson("x", "y")} AS correlation
FROM met LEFT JOIN days USING (ticker_a, ticker_b) GROUP BY ALL"""

ROLLING_CORRELATION = f"""WITH {PANELS}
SELECT study_id, driver, trade_date, if(count(driver_return + target_return) OVER w = 30,
    {pearson("driver_return", "target_return", "OVER w")}, NULL) AS correlation
FROM pairs WINDOW w AS (PARTITION BY study_id, driver ORDER BY trade_date ROWS 29 PRECEDING)"""

LEAD_LAG_CORRELATIONS = f"""WITH {PANELS},
shifted AS (
    SELECT t.study_id, t.driver, lag_days, d.driver_return + 0 * t.target_return AS x,
        t.target_return + 0 * d.driver_return AS y
    FROM (SELECT *, unnest(range(-25, 26))::INT AS lag_days FROM pairs) t
    LEFT JOIN pairs d ON d.study_id = t.study_id AND d.driver = t.driver
        AND d.trade_date = t.trade_date - lag_days)
SELECT study_id, driver, lag_days, count(x) AS n_pairs, {pearson("x", "y")} AS correlation
FROM shifted GROUP BY ALL"""

TOP_LEADING_DRIVERS = f"""WITH {SERIES},
known AS (
    SELECT * FROM series_returns JOIN series_catalog USING (ticker) WHERE daily_return IS NOT NULL),
candidates AS (
    SELECT t.ticker AS target_ticker, d.ticker AS driver, count(*) AS n_pairs,
        {pearson("t.daily_return", "d.daily_return")} AS correlation
    FROM known t JOIN known d ON d.trade_date = t.trade_date - 1
    WHERE t.market_group = 'local' AND d.market_group = 'global' GROUP BY ALL)
SELECT target_ticker,
    (row_number() OVER (PARTITION BY target_ticker ORDER BY correlation DESC, driver))::INT
        AS position,
    driver, n_pairs, correlation
FROM candidates WHERE n_pairs >= 250 AND correlation IS NOT NULL QUALIFY position <= 4"""
