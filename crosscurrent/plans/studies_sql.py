"""DuckDB reference SQL for the summaries returned by the end-to-end queries."""

from crosscurrent.plans.shared_sql import (
    INFLUENCE,
    PANELS,
    PROCESSED,
    IS_VALID_BAR,
    sample_stddev,
    pearson,
)

DESCRIPTIVE_STUDY = f"""WITH {PANELS}
SELECT study_id, m.ticker, m.is_target, count(*) AS n_days, avg(m.daily_return) AS mean_return,
    {sample_stddev("m.daily_return")} AS stddev_return,
    if(m.is_target, 1, {pearson("m.close_px", "t.close_px")}) AS close_corr
FROM panel_returns m JOIN panel t USING (study_id, trade_date)
WHERE t.is_target GROUP BY study_id, m.ticker, m.is_target"""

RAW_FILES_TO_INFLUENCE = f"""WITH {PROCESSED},
series AS (
    SELECT ticker, trade_date, close_px FROM processed WHERE {IS_VALID_BAR} QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY landed_at DESC, file_id DESC) = 1),
{INFLUENCE}"""
