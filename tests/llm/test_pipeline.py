"""Test each pipeline stage on injected test documents, and every job on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crosscurrent.llm import queries
from crosscurrent.llm.__main__ import main
from crosscurrent.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    benchmark_table,
    write_data_folder,
    document_table,
    with_doc_ids,
    random_text,
)

# The benchmark item and the password are synthetic.
QUESTION = "Which of the three ferries leaves the north pier first on a winter morning"
PASSWORD = "password = hunter2hunter2"


def test_stages_handle_injected_cases_and_preserve_clean_documents(spark, tmp_path):
    syllables = "ka lo mi ren", "zé qui ou vè"
    clean_rows = with_doc_ids(
        random_text(seed, 80, syllables[seed % 2]) for seed in range(30)
    )
    injected_rows = [
        (100, None),
        (101, "12345 67890 !!!"),
        (102, clean_rows[0][1]),
        (103, clean_rows[1][1].replace(" ", "\n")),
        clean_rows[2],
        (104, f"{random_text(104, 200)} {QUESTION.upper()}"),
        (105, f"{QUESTION} {random_text(105, 9)}"),
        (106, f"{random_text(106, 80)} {PASSWORD}"),
        (None, random_text(107, 80)),
    ]
    table = document_table(
        clean_rows + injected_rows, ["ka", "zé"] * 15 + [None] * len(injected_rows)
    )
    data_dir = write_data_folder(
        tmp_path, documents=table, benchmark=benchmark_table([(1, QUESTION)])
    )
    docs = queries.read_documents(spark, data_dir)
    dropped_ids = []
    texts = dict(clean_rows + injected_rows)
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        previous_texts = texts
        texts = dict(docs.select("doc_id", "text").collect())
        dropped_ids.append(previous_texts.keys() - texts.keys())
        assert docs.dtypes == expected_dtypes
    assert dropped_ids == [{100, 101}, {102, 103, None}, {105}, set()]
    assert texts == dict(clean_rows) | {
        104: f"{random_text(104, 200)} \n",
        106: f"{random_text(106, 80)} [SECRET]",
    }
    assert docs.filter("n_chars = length(text)").count() == len(texts)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    decode = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).decode
    assert {
        row.doc_id: decode(np.frombuffer(row.ids, "<u4")[:-1]) for row in packed
    } == texts
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(packed)


def test_cli_runs_query(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, documents=document_table([(1, PASSWORD)]))
    main(["secret_spans", f"--data={data_dir}", f"--out={data_dir}/found"])
    assert pq.read_table(f"{data_dir}/found")["spans"].to_pylist() == ["assign:0:25"]


def row_counts(spark, data_dir: str) -> list[int]:
    """Count pipeline and query output rows concurrently, as jobs on tiny tables are mostly idle."""
    with ThreadPoolExecutor(4) as pool:
        jobs = [corpus_pipeline.run, *queries.QUERIES]
        return list(
            pool.map(lambda job: len(job(spark.newSession(), data_dir).collect()), jobs)
        )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_jobs_handle_empty_and_id_only_tables(spark, tmp_path, n_rows):
    ids = pa.array(range(n_rows), pa.int64())
    rows = with_doc_ids([None] * n_rows)
    vectors = pa.nulls(n_rows, pa.list_(pa.float32()))
    data_dir = write_data_folder(
        tmp_path,
        documents=document_table(rows),
        benchmark=benchmark_table(rows),
        labels=pa.table({"doc_id": ids, "toxic": ids}),
        embeddings=pa.table({"vec_id": ids, "embedding": vectors}),
    )
    expected = [
        0 if query is queries.nearest_embeddings else n_rows
        for query in queries.QUERIES
    ]
    assert row_counts(spark, data_dir) == [0, *expected]
