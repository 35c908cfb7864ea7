"""Reference DuckDB SQL for the file queries."""

from crosscurrent.plans.shared_sql import (
    BARS,
    MEASURES,
    PANELS,
    PROCESSED,
    RAW_LINES,
    IS_VALID_BAR,
    forward_filled,
    in_usd,
    latest_bars,
)

LAND_CATALOG_QUOTES = """
SELECT lower(replace(display_name, ' ', '_')) AS folder, market_group, feed_quotes.*
FROM feed_quotes JOIN series_catalog USING (ticker)
WHERE quote_ts >= '2010-01-01' AND quote_ts < '2023-12-31'"""

LAND_AND_PREPROCESS = f"""WITH
bars AS ({latest_bars("quote_ts >= '2010-01-01' AND quote_ts < '2023-12-31'")}),
series AS ({forward_filled("bars")})
SELECT ticker, trade_date, lower(replace(display_name, ' ', '_')) AS folder, converted, {MEASURES}
FROM {in_usd("series")} JOIN series_catalog USING (ticker)"""

LIST_RAW_FILES = f"""WITH {RAW_LINES}
SELECT ticker, file_name, strlen(file_text) AS n_bytes, len(lines) AS n_lines
FROM file_lines JOIN raw_files USING (file_id)"""

PREPROCESS_RAW_FILES = f"""WITH {PROCESSED}
SELECT file_id, ticker, trade_date, {MEASURES} FROM processed"""

LOAD_PROCESSED_SERIES = f"""WITH {PROCESSED}
SELECT ticker, trade_date, {MEASURES}, count(*) OVER (PARTITION BY ticker, trade_date) AS copies
FROM processed"""

INFER_RAW_TYPES = rf"""WITH {RAW_LINES},
cell_values AS (
    SELECT * FROM (
        SELECT file_id, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
        FROM split_lines WHERE line_no > 0)
    WHERE cell <> '')
SELECT file_id, position::INT AS position, header, count(cell) AS n_values,
    CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'))
            THEN 'double'
        WHEN count(try_cast(left(cell, 10) AS DATE)) < count(cell) THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d')) THEN 'date'
        WHEN bool_and(regexp_full_match(cell,
            '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?'
            )) THEN 'timestamp'
        ELSE 'string' END AS inferred_type
FROM headers LEFT JOIN cell_values USING (file_id, position) GROUP BY ALL"""

UNIFY_HEADERS = f"""WITH {RAW_LINES}
SELECT file_id, position, header,
    CASE WHEN dropped THEN 'drop' WHEN field IS NULL THEN 'keep' ELSE 'rename' END AS action,
    if(dropped, NULL, coalesce(field, header)) AS unified_name, places IS NOT NULL AS usable
FROM headers LEFT JOIN layouts USING (file_id)"""

READ_RAW_CELLS = f"WITH {RAW_LINES} SELECT * EXCLUDE (landed_at) FROM raw_cells"

AUDIT_RAW_FILES = f"""WITH {RAW_LINES},
counts AS (
    SELECT file_id, count(line_no) FILTER ({IS_VALID_BAR}) AS n_valid,
        count(line_no) FILTER (NOT ({IS_VALID_BAR})) AS n_invalid,
        count(DISTINCT trade_date) FILTER ({IS_VALID_BAR}) AS n_days
    FROM layouts LEFT JOIN parsed_lines USING (file_id) GROUP BY file_id)
SELECT file_id, CASE WHEN NOT ends_with(file_name, '.csv') THEN 'skipped'
    WHEN n_valid IS NULL THEN 'unusable' ELSE 'usable' END AS status, n_valid, n_invalid, n_days
FROM raw_files LEFT JOIN counts USING (file_id)"""

CONSOLIDATE_SERIES_FILES = f"""WITH {RAW_LINES},
winners AS (
    SELECT * FROM valid_lines QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1)
SELECT ticker, trade_date, {MEASURES}, file_id FROM ({forward_filled("winners")})"""

SERIES_FOLDER_NAMES = """
SELECT ticker, lower(replace(display_name, ' ', '_')) AS folder,
    count(*) OVER (PARTITION BY folder) AS n_sharing
FROM series_catalog"""

WRITE_SORTED_SERIES = f"""WITH {BARS}
SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS line_no,
    {MEASURES}
FROM bars"""

EXPORT_WIDE_PANEL = f"""WITH {PANELS},
cells AS (
    SELECT study_id, trade_date, unnest([raw_value, scaled_value]) AS cell,
        unnest(['', 'scaled_']) || ticker || '_' || upper(field[1]) || field[2:] AS column_name
    FROM panel JOIN series_fields USING (ticker, trade_date))
SELECT study_id, column_name, count(*) AS n_rows, arg_min(cell, trade_date) AS first_value,
    arg_max(cell, trade_date) AS last_value, avg(cell) AS mean_value
FROM cells GROUP BY ALL"""
