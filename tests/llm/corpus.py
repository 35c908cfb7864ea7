"""Small test corpora with edge-case rows. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = """
    row label score length start piece offset rank count salt ids shard cell block fingerprint root
    spans base matches flags parts overlap secrets candidates language place order held_out
""".split()


def random_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha bel or"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


LONG_TEXT = random_text(0, 210_000)
EDGE_CASE_ROWS: list[Row] = [
    (-5, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c "),
    (9003, "one"),
    (9004, "Two  WORDS\n"),
    (9005, "Ünï İstanbul ΟΔΟΣ é    漢字😀 \x00 it's <|endoftext|>  a\n\n b×. x² ,"),
    (9006, "the same text twice"),
    (9006, "the same text twice"),
    (2**40, "the same text twice"),
    (None, "a text without an id"),
    (9007, LONG_TEXT),
]


def with_doc_ids(texts: Iterable[str | None]) -> list[Row]:
    return list(enumerate(texts))


def document_table(
    rows: Sequence[Row], langs: Sequence[str | None] | None = None
) -> pa.Table:
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(langs or [None] * len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or 0 for _, text in rows], pa.int64()),
    }
    return pa.table(
        columns | dict.fromkeys(CLASHING_NAMES, pa.array(["x"] * len(rows), "string"))
    )


def documents(
    spark: SparkSession, rows: Sequence[Row], langs: Sequence | None = None
) -> DataFrame:
    return spark.createDataFrame(document_table(rows, langs))


def benchmark_table(items: Sequence[Row]) -> pa.Table:
    return (
        document_table(items)
        .select(["doc_id", "text"])
        .rename_columns(["item_id", "text"])
    )


def write_data_folder(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
