"""Build small input tables from Python rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crosscurrent.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_ids = count(1)


def quote(
    ticker: str, day: date | str, close: float, late_by: int = 0, **overrides
) -> dict:
    """Build a complete feed row, fetched on the evening of ``day`` plus ``late_by`` days."""
    midnight = datetime.combine(date.fromisoformat(str(day)), time())
    row = {
        "quote_id": next(_ids),
        "ticker": ticker,
        "quote_ts": midnight,
        "open_px": close - 0.25,
        "high_px": close + 1.0,
        "low_px": close - 1.0,
        "close_px": close,
        "volume": 1000,
        "fetched_at": midnight + timedelta(days=late_by, hours=20),
    }
    return row | overrides


def history(
    ticker: str, start: str, closes: Iterable[float], step: int = 1
) -> list[dict]:
    start_date = date.fromisoformat(start)
    return [
        quote(ticker, start_date + timedelta(i * step), close)
        for i, close in enumerate(closes)
    ]


def listing(
    ticker: str, group: str, currency: str | None = "USD", name: str | None = None
) -> dict:
    display_name = ticker if name is None else name
    return dict(
        ticker=ticker, display_name=display_name, market_group=group, currency=currency
    )


def study(study_id: int, target: str, drivers: list[str | None] | None) -> dict:
    return {"study_id": study_id, "target_ticker": target, "driver_tickers": drivers}


def raw_file(ticker: str, name: str, text: str, landed: str = "2024-01-01") -> dict:
    row = {
        "file_id": next(_ids),
        "ticker": ticker,
        "file_name": name,
        "file_text": text,
    }
    return row | {"landed_at": datetime.fromisoformat(landed)}


def rate(currency: str, timestamp: str, value: float | None, **overrides) -> dict:
    rates = dict.fromkeys(("fx_open", "fx_high", "fx_low", "fx_close"), value)
    row = {
        "rate_id": next(_ids),
        "currency": currency,
        "rate_ts": datetime.fromisoformat(timestamp),
    }
    return row | rates | overrides


def text_row(ticker: str, date_text: str | None, value: str | None) -> dict:
    fields = dict.fromkeys(
        ("price_text", "open_text", "high_text", "low_text", "vol_text"), value
    )
    row = {"row_id": next(_ids), "ticker": ticker, "date_text": date_text}
    return row | fields | {"loaded_at": datetime(2024, 1, 1)}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(rows, schema)


def create_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], base_dir: Path | None = None
) -> str:
    """Write all input tables as Parquet, prepending the rows from ``base_dir`` if given."""
    for name in SCHEMAS:
        table = arrow_table(name, tables.get(name, []))
        if base_dir:
            base_table = pq.read_table(base_dir / f"{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
