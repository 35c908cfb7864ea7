"""Call NumPy on array columns, through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_RESULT_CHUNK_BYTES = 1 << 20


def array_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Turn a function of one row's arrays into a column function.

    Positional arguments are columns; keyword arguments reach the function unchanged. Arrays arrive
    as NumPy views with NaN for null, structs as dicts, and NaN in the result becomes null.
    """

    def decorate(step: Callable) -> Callable[..., Column]:
        @wraps(step)
        def column(*inputs: Column | str, **options) -> Column:
            spark_type = DataType.fromDDL(return_type)
            arrow_type = to_arrow_type(spark_type)
            n_inputs = len(inputs)

            def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
                for batch in batches:
                    rows = zip(*map(row_values, batch if n_inputs > 1 else [batch]))
                    for results in _chunk_results(
                        step(*row, **options) for row in rows
                    ):
                        yield pa.array(results, arrow_type, from_pandas=True)

            run.__name__ = step.__name__.lstrip("_")
            # The flag keeps the optimizer from copying a costly call into a pushed-down filter.
            return arrow_udf(run, spark_type).asNondeterministic()(*inputs)

        return column

    return decorate


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once."""
    return rows.withColumn("_fields", struct).select(*rows.columns, "_fields.*")


def row_values(column: pa.Array | pa.ChunkedArray) -> Sequence:
    """An Arrow column's value in each row, without making a Python object per array element."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_struct(column.type):
        fields = zip(*map(row_values, column.flatten()))
        rows = [dict(zip(column.type.names, values)) for values in fields]
    elif pa.types.is_list(column.type):
        values = row_values(column.values)
        offsets = column.offsets.to_pylist()
        rows = [values[start:end] for start, end in zip(offsets, offsets[1:])]
    else:
        return column.to_numpy(zero_copy_only=False)
    return [
        row if valid else None
        for row, valid in zip(rows, column.is_valid().to_pylist())
    ]


def _chunk_results(results: Iterable) -> Iterator[list]:
    """A batch's results, a megabyte at a time. Models and paths can far outgrow their inputs."""
    piece, size = [], 0
    for result in results:
        piece.append(result)
        size += _size(result)
        if size >= _RESULT_CHUNK_BYTES:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def _size(value: object) -> int:
    if isinstance(value, dict | list | tuple):
        return sum(map(_size, value.values() if isinstance(value, dict) else value))
    return getattr(value, "nbytes", 8)
