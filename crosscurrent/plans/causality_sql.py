"""Reference DuckDB SQL for the causality queries that have a closed-form solution."""

from crosscurrent.plans.shared_sql import (
    BARS,
    FIRST_LAG_TESTS,
    INFLUENCE,
    PANELS,
    pearson,
)

# 3.8414... is the chi-square critical value at the 5% level with one degree of freedom.
DRIVER_INFLUENCE_RANKING = f"""WITH {PANELS}, {FIRST_LAG_TESTS}
SELECT driver, count(DISTINCT target_ticker) AS n_targets,
    count(DISTINCT target_ticker) FILTER (chi2 > 3.841458820694124) AS n_led,
    rank() OVER (ORDER BY n_led DESC) AS position
FROM first_lag_tests GROUP BY driver"""

TRADING_DAY_INFLUENCE = f"WITH {BARS}, series AS (SELECT * FROM bars), {INFLUENCE}"

DRIVER_SENSITIVITIES = f"""WITH {PANELS}, {FIRST_LAG_TESTS},
cases AS (
    SELECT study_id, driver, other AS x, y,
        unnest(['any', CASE WHEN other < 0 THEN 'fell' WHEN other > 0 THEN 'rose' END])
            AS driver_move
    FROM lagged_pairs WHERE other + y IS NOT NULL),
fits AS (
    SELECT study_id, driver, driver_move, count(*) AS n_days, regr_slope(y, x) AS slope,
        pow({pearson("x", "y")}, 2) AS r_squared, var_pop(y) / var_pop(x) AS ratio
    FROM cases WHERE driver_move IS NOT NULL GROUP BY ALL)
SELECT study_id, driver, driver_move, n_days, slope + 0 * r_squared AS slope,
    sqrt(ratio * abs(1 - r_squared) / nullif(n_days - 2, 0)) AS std_error, r_squared
FROM fits"""
