"""Common table expressions shared by the DuckDB reference queries.

They implement the definitions directly, using date spines, as-of joins and daily alignment, and
share none of the optimisations used in the Spark plans.
"""

MEASURES = "open_px, high_px, low_px, close_px, volume"

IS_COMPLETE_QUOTE = """coalesce(isfinite(open_px) AND isfinite(high_px) AND isfinite(low_px)
    AND isfinite(close_px) AND volume IS NOT NULL, false)"""

IS_VALID_BAR = f"list_count([{MEASURES}]) = 5 AND trade_date IS NOT NULL"


def parsed_date(column: str) -> str:
    text = f"trim({column}, ' ')"
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d\d\d\d')
            THEN try_strptime({text}, '%m/%d/%Y')::DATE
        WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d([ T]\d\d?:\d\d.*)?')
            THEN try_cast(left({text}, 10) AS DATE) END"""


def parsed_number(column: str) -> str:
    text = f"upper(replace(trim({column}, ' '), ',', ''))"
    value = f"""try_cast(rtrim({text}, 'KMB') AS DOUBLE)
        * CASE right({text}, 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END"""
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?[KMB]?')
        AND isfinite({value}) THEN {value} END"""


def parsed_bar(close_col: str, volume_col: str) -> str:
    return f"""{parsed_date("date_text")} AS trade_date, {parsed_number("open_text")} AS open_px,
        {parsed_number("high_text")} AS high_px, {parsed_number("low_text")} AS low_px,
        {parsed_number(close_col)} AS close_px, {parsed_number(volume_col)} AS volume"""


def calendar(table: str, key: str = "ticker") -> str:
    """Return SQL for a daily date spine from each key's first to its last ``trade_date``."""
    return f"""(SELECT {key}, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE
            AS trade_date
        FROM (SELECT {key}, min(trade_date) AS first_day, max(trade_date) AS last_day
              FROM {table} GROUP BY ALL))"""


def forward_filled(table: str, key: str = "ticker") -> str:
    return f"""SELECT d.trade_date, t.* RENAME (trade_date AS source_date)
        FROM {calendar(table, key)} d
        ASOF JOIN {table} t ON d.{key} = t.{key} AND d.trade_date >= t.trade_date"""


def with_return(table: str, keys: str) -> str:
    return f"""SELECT *, CASE WHEN lag(close_px) OVER w IS NULL THEN 0
            ELSE (close_px - lag(close_px) OVER w) / nullif(lag(close_px) OVER w, 0)
            END AS daily_return
        FROM {table} WINDOW w AS (PARTITION BY {keys} ORDER BY trade_date)"""


def with_rates(table: str) -> str:
    """Return SQL that joins each FX rate's latest finite value by ``currency`` as of ``trade_date``."""
    joins = " ".join(
        f"""ASOF LEFT JOIN (
            SELECT currency, rate_ts::DATE AS day, {rate} FROM fx_quotes WHERE isfinite({rate})
            QUALIFY row_number() OVER (
                PARTITION BY currency, rate_ts::DATE ORDER BY rate_ts DESC, rate_id DESC) = 1
        ) {rate}s ON t.currency = {rate}s.currency AND t.trade_date >= {rate}s.day"""
        for rate in ("fx_open", "fx_high", "fx_low", "fx_close")
    )
    return f"""(SELECT t.*, fx_open, fx_high, fx_low, fx_close, fx_closes.day AS fx_close_date
        FROM {table} t {joins})"""


def in_usd(table: str) -> str:
    flagged = f"""(SELECT s.*, currency,
            coalesce(market_group = 'local' AND currency IS DISTINCT FROM 'USD', false) AS converted
        FROM {table} s LEFT JOIN series_catalog USING (ticker))"""
    usd_prices = ", ".join(
        f"{field}_px * if(converted, fx_{field}, 1) AS {field}_px"
        for field in ("open", "high", "low", "close")
    )
    return f"(SELECT * REPLACE ({usd_prices}) FROM {with_rates(flagged)})"


def pearson(x: str, y: str, over: str = "") -> str:
    return f"""CASE WHEN min({x}) {over} < max({x}) {over} AND min({y}) {over} < max({y}) {over}
        THEN corr({x}, {y}) {over} END"""


def sample_stddev(value: str, over: str = "") -> str:
    return f"""CASE WHEN min({value}) {over} < max({value}) {over} THEN stddev_samp({value}) {over}
        WHEN count({value}) {over} > 1 THEN 0 END"""


def _minmax_scaled(value: str) -> str:
    return f"""coalesce(({value} - min({value}) OVER t)
        / nullif(max({value}) OVER t - min({value}) OVER t, 0), 0.5)"""


def latest_bars(condition: str = "true") -> str:
    return f"""SELECT ticker, quote_ts::DATE AS trade_date, open_px, high_px, low_px, close_px,
            volume::DOUBLE AS volume, quote_id, fetched_at
        FROM feed_quotes WHERE {IS_COMPLETE_QUOTE} AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, quote_id DESC) = 1"""


BARS = f"bars AS ({latest_bars()})"

SERIES = f"""{BARS},
series AS ({forward_filled("bars")}),
series_returns AS ({with_return("series", "ticker")}),
scaled AS (
    SELECT *, {_minmax_scaled("open_px")} AS scaled_open, {_minmax_scaled("high_px")} AS scaled_high,
        {_minmax_scaled("low_px")} AS scaled_low, {_minmax_scaled("close_px")} AS scaled_close,
        {_minmax_scaled("volume")} AS scaled_volume
    FROM series WINDOW t AS (PARTITION BY ticker)),
series_fields AS (
    SELECT ticker, trade_date, unnest(['open', 'high', 'low', 'close', 'volume']) AS field,
        unnest([{MEASURES}]) AS raw_value,
        unnest([scaled_open, scaled_high, scaled_low, scaled_close, scaled_volume]) AS scaled_value
    FROM scaled)"""

# Requires a preceding `series` CTE.
ALIGNMENT = f"""members AS (
    SELECT *, ticker = target_ticker AS is_target,
        count(*) OVER (PARTITION BY study_id) AS n_members
    FROM (SELECT DISTINCT study_id, target_ticker,
            unnest(list_append(coalesce(driver_tickers, []), target_ticker)) AS ticker FROM studies)
    WHERE ticker IS NOT NULL),
panel AS (
    SELECT * FROM members JOIN series USING (ticker)
    QUALIFY count(*) OVER (PARTITION BY study_id, trade_date) = n_members),
panel_returns AS ({with_return("panel", "study_id, ticker")}),
pairs AS (
    SELECT study_id, d.ticker AS driver, trade_date, d.target_ticker,
        d.daily_return AS driver_return, t.daily_return AS target_return,
        d.close_px AS driver_close, t.close_px AS target_close
    FROM panel_returns d JOIN panel_returns t USING (study_id, trade_date)
    WHERE t.is_target AND NOT d.is_target)"""

PANELS = f"{SERIES}, {ALIGNMENT}"

TEXT_BARS = f"""text_rows AS (SELECT *, {parsed_bar("price_text", "vol_text")} FROM text_quotes),
text_bars AS (
    SELECT ticker, trade_date, {MEASURES}, row_id FROM text_rows WHERE {IS_VALID_BAR}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, row_id DESC) = 1)"""

RAW_LINES = rf"""file_lines AS (
    SELECT file_id, list_filter(
        string_split_regex(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM raw_files WHERE ends_with(file_name, '.csv')),
split_lines AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
          FROM file_lines)),
headers AS (
    SELECT *, contains(header, 'Adj Close') OR header = 'Change %' AS dropped,
        CASE WHEN dropped THEN NULL
            WHEN contains(header, 'Close') THEN 'Close' WHEN contains(header, 'High') THEN 'High'
            WHEN contains(header, 'Low') THEN 'Low' WHEN contains(header, 'Open') THEN 'Open'
            WHEN contains(header, 'Volume') OR contains(header, 'Vol.') THEN 'Volume'
            WHEN contains(header, 'Price') THEN 'Close' WHEN contains(header, 'Date') THEN 'Date'
        END AS field
    FROM (SELECT file_id, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS header
          FROM split_lines WHERE line_no = 0)),
layouts AS (
    SELECT file_id, list(position ORDER BY field) AS places FROM headers WHERE field IS NOT NULL
    GROUP BY file_id HAVING count(*) = 6 AND count(DISTINCT field) = 6),
raw_cells AS (
    SELECT file_id, ticker, landed_at, line_no, nullif(cells[places[2]], '') AS date_text,
        nullif(cells[places[5]], '') AS open_text, nullif(cells[places[3]], '') AS high_text,
        nullif(cells[places[4]], '') AS low_text, nullif(cells[places[1]], '') AS close_text,
        nullif(cells[places[6]], '') AS volume_text
    FROM split_lines JOIN layouts USING (file_id) JOIN raw_files USING (file_id)
    WHERE line_no > 0),
parsed_lines AS (
    SELECT file_id, ticker, landed_at, line_no, {parsed_bar("close_text", "volume_text")}
    FROM raw_cells),
valid_lines AS (SELECT * FROM parsed_lines WHERE {IS_VALID_BAR})"""

PROCESSED = f"""{RAW_LINES},
file_bars AS (
    SELECT * FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY file_id, trade_date ORDER BY line_no DESC) = 1),
file_series AS ({forward_filled("file_bars", "file_id")}),
processed AS {in_usd("file_series")}"""

# Requires a preceding `pairs` CTE. At lag 1 the statistic is n * r^2 / (1 - r^2), where r is the
# partial correlation of the target's return with the driver's lagged return, given its own lag.
FIRST_LAG_TESTS = f"""lagged_pairs AS (
    SELECT study_id, driver, target_ticker, driver_return, target_return AS y,
        lag(target_return) OVER w AS own, lag(driver_return) OVER w AS other
    FROM pairs WINDOW w AS (PARTITION BY study_id, driver ORDER BY trade_date)),
lag_moments AS (
    SELECT study_id, driver, target_ticker, count(*) AS n, {pearson("y", "own")} AS y_own,
        {pearson("y", "other")} AS y_other, {pearson("own", "other")} AS own_other
    FROM lagged_pairs WHERE y + own + other + driver_return IS NOT NULL GROUP BY ALL),
first_lag_tests AS (
    SELECT *, pow(y_other - y_own * own_other, 2) / (1 - y_own * y_own)
            / (1 - own_other * own_other) AS r2, n * r2 / (1 - r2) AS chi2
    FROM lag_moments
    WHERE n > 3 AND greatest(abs(y_own), abs(own_other), r2) < 1 - 1e-12 AND r2 IS NOT NULL)"""

# Requires a preceding `series` CTE and includes the final SELECT. The p-value is one minus the
# regularised lower incomplete gamma function, evaluated as a power series.
INFLUENCE = f"""{ALIGNMENT}, {FIRST_LAG_TESTS},
tracked AS (
    SELECT study_id, driver, count(*) AS n_days,
        {pearson("driver_close", "target_close")} AS close_corr
    FROM pairs GROUP BY ALL)
SELECT tracked.*, chi2, if(chi2 > 100, 0, 1 - list_sum(list_transform(range(200),
    lambda k: exp((k + 0.5) * ln(chi2 / 2 + 1e-300) - chi2 / 2 - lgamma(k + 1.5))))) AS p_value
FROM tracked LEFT JOIN first_lag_tests USING (study_id, driver)"""
