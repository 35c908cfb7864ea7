"""Reference DuckDB SQL for the forecast queries that do not train a model."""

from crosscurrent.plans.shared_sql import SERIES

LAG_FEATURES = f"""WITH {SERIES}
SELECT ticker, trade_date,
    [scaled_open, scaled_high, scaled_low, scaled_close, scaled_volume] AS scaled_features,
    lag(scaled_features, 1) OVER w AS lag_1, lag(scaled_features, 2) OVER w AS lag_2,
    lag(scaled_features, 3) OVER w AS lag_3, year(trade_date)::INT AS year,
    month(trade_date)::INT AS month, (dayofweek(trade_date) + 1)::INT AS day_of_week,
    scaled_close AS label
FROM scaled WINDOW w AS (PARTITION BY ticker ORDER BY trade_date) QUALIFY lag_3 IS NOT NULL"""

BASELINE_METRICS = f"""
SELECT ticker, lag_days, count(*) AS n_examples, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss)) AS mae,
    if(min(label) < max(label), 1 - avg(miss * miss) / var_pop(label), NULL) AS r2
FROM (SELECT ticker, label, unnest([1, 2, 3]) AS lag_days,
        label - unnest([lag_1[4], lag_2[4], lag_3[4]]) AS miss
      FROM ({LAG_FEATURES}))
GROUP BY ALL"""
