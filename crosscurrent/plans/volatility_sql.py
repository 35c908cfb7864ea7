"""DuckDB reference SQL for the fixed-parameter GARCH query, which needs no optimiser."""

from crosscurrent.plans.shared_sql import SERIES

# The recursion is unrolled over the last 300 shocks; the weight of older ones is below 1e-21.
GARCH_VARIANCE_PATH = f"""WITH {SERIES},
samples AS (
    SELECT ticker, trade_date, 300 * daily_return AS r FROM series_returns
    QUALIFY trade_date > min(trade_date) OVER (PARTITION BY ticker) AND r IS NOT NULL),
shocks AS (
    SELECT ticker, trade_date, r - avg(r) OVER t AS e, var_pop(r) OVER t AS v FROM samples
    WINDOW t AS (PARTITION BY ticker) QUALIFY min(r) OVER t < max(r) OVER t),
recent AS (
    SELECT *, list(e * e) OVER (
        PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 300 PRECEDING AND 1 PRECEDING) AS past
    FROM shocks),
paths AS (
    SELECT *, list_reduce(
        list_prepend(v, past), lambda h, square: 0.05 * v + 0.1 * square + 0.85 * h) AS level
    FROM recent)
SELECT ticker, trade_date, level / 90000 AS variance, e / sqrt(level) AS std_residual FROM paths"""
