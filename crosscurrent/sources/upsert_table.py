"""A keyed Parquet table that supports upserts without rewriting or rereading existing data."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from crosscurrent.operators.calendars import date_bounds
from crosscurrent.operators.versions import latest_per_key
from crosscurrent.runtime import input_bytes
from crosscurrent.sources.folders import Folder

RowFilter = Callable[[DataFrame], DataFrame]
# (bucket, year) pairs for partition pruning, with buckets computed modulo _MAX_BUCKETS.
Footprint = set[tuple[int, int]]

_COMMITTED = "_COMMITTED"
_MAX_CHANGED_FRACTION = 0.25
_MIN_BUCKETS, _MAX_BUCKETS = 2, 4096
_BYTES_PER_BUCKET = 1 << 30
_BOUNDS_SCHEMA = "ticker string, first_date date, last_date date, bucket int"
_COMMIT_NAME_PATTERN = re.compile(r"(\d{10})-(snapshot|folded|changes)-(\d+)")


class _Commit(NamedTuple):
    number: int
    kind: str
    buckets: int
    folder: Folder


class UpsertTable:
    """A merge-on-read table: a snapshot plus numbered deltas, resolved to the latest row per key.

    Each commit is partitioned by a hash bucket of the first key, with more buckets for more data. A
    table keyed by ``trade_date`` is also partitioned by year and stores each ticker's date bounds.

    A commit is visible only once its marker file exists and is immutable from then on. A failed
    write therefore leaves the table unchanged, and a DataFrame from ``read`` is unaffected by
    later upserts. Concurrent writers are not supported. This class never deletes data;
    ``superseded`` lists the folders eligible for deletion.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._is_dated = "trade_date" in keys
        self._compact_after = compact_after
        self.columns: list[str] = StructType.fromDDL(schema).names

    def exists(self) -> bool:
        return bool(self._current_steps())

    def footprint(self, df: DataFrame) -> Footprint:
        """Return the partitions that may contain the keys in ``df``, at most 4,096 per year."""
        return set(
            df.select(*self._partitions(_MAX_BUCKETS).values()).distinct().collect()
        )

    def read(
        self, key_filter: RowFilter | None = None, partitions: Footprint | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally restricted by ``key_filter`` and ``partitions``.

        Other partitions are pruned. ``key_filter`` is applied directly to each scan, before any
        shuffle, and must depend only on the key columns.
        """
        commits = self._current_steps()
        if not commits:
            return self._spark.createDataFrame([], self._schema).filter(lit(False))
        scans = [self._scan(commit, partitions) for commit in commits]
        snapshot, *deltas = map(key_filter, scans) if key_filter else scans
        if not deltas:
            return snapshot
        unchanged = snapshot.join(
            reduce(DataFrame.unionByName, deltas), self._keys, "left_anti"
        )
        return self._latest(deltas).unionByName(unchanged)

    def version(self) -> int:
        """Return the table version, which increases with every commit and is 0 before the first."""
        return max((commit.number for commit in self._current_steps()), default=0)

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows written after ``version``, by an upsert or by compaction."""
        new_commits = [
            commit for commit in self._current_steps() if commit.number > version
        ]
        if not new_commits or new_commits[0].kind == "snapshot":
            return self.read().filter(lit(bool(new_commits)))
        return self._latest([self._scan(commit) for commit in new_commits])

    def date_bounds(self, partitions: Footprint) -> DataFrame:
        """Return the stored ``first_date`` and ``last_date`` per ticker in the partitions' buckets."""
        scans = (
            self._spark.read.schema(_BOUNDS_SCHEMA)
            .parquet((commit.folder / "bounds").path)
            .filter(
                _in_predicate(
                    "bucket", {bucket % commit.buckets for bucket, _ in partitions}
                )
            )
            for commit in self._current_steps()
        )
        first = F.min("first_date").alias("first_date")
        last = F.max("last_date").alias("last_date")
        return reduce(DataFrame.union, scans).groupBy("ticker").agg(first, last)

    def upsert(self, df: DataFrame, sized_like: DataFrame | None = None) -> None:
        """Atomically insert or replace the rows in ``df``, whose keys must be unique.

        If ``df`` was diffed against this table, pass its source batch as ``sized_like`` for sizing.
        """
        n_commits = len(self._current_steps())
        size_bytes = input_bytes(sized_like or df)
        self._commit(df, "changes" if n_commits else "snapshot", size_bytes)
        if n_commits >= self._compact_after:
            self._fold_changes()

    def compact(self) -> None:
        """Write the current rows as a new snapshot so reads no longer need to merge deltas."""
        df = self.read()
        self._commit(df, "snapshot", input_bytes(df))

    def superseded(self) -> list[str]:
        """Return the paths of compacted commits and failed writes, which new reads no longer need."""
        active = {commit.number for commit in self._current_steps()}
        older = (
            commit
            for commit in self._all_steps()
            if commit.number < max(active, default=0)
        )
        return [commit.folder.path for commit in older if commit.number not in active]

    def _fold_changes(self) -> None:
        """Merge the deltas, or fully compact if they exceed ``_MAX_CHANGED_FRACTION`` of the snapshot."""
        snapshot, *deltas = self._current_steps()
        delta_bytes = sum(commit.folder.size() for commit in deltas)
        if delta_bytes > _MAX_CHANGED_FRACTION * snapshot.folder.size():
            self.compact()
        else:
            self._commit(
                self._latest([self._scan(commit) for commit in deltas]),
                "folded",
                delta_bytes,
            )

    def _partitions(self, n_buckets: int) -> dict[str, Column]:
        bucket = pmod(xxhash64(self._keys[0]), lit(n_buckets)).cast("int")
        return {
            "bucket": bucket,
            "year": F.year("trade_date") if self._is_dated else lit(0),
        }

    def _scan(self, commit: _Commit, partitions: Footprint | None = None) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, bucket int, year int")
        df = reader.parquet((commit.folder / "rows").path)
        if partitions is not None:
            partition_ids = {
                year * commit.buckets + bucket % commit.buckets
                for bucket, year in partitions
            }
            df = df.filter(
                _in_predicate(f"year * {commit.buckets} + bucket", partition_ids)
            )
        return df.select(self.columns)

    def _latest(self, deltas: Sequence[DataFrame]) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0]
        indexed_deltas = (
            df.withColumn("_step", lit(index)) for index, df in enumerate(deltas)
        )
        versions = reduce(DataFrame.unionByName, indexed_deltas)
        return latest_per_key(versions, self._keys, ["_step"]).drop("_step")

    def _commit(self, df: DataFrame, kind: str, size_bytes: int) -> None:
        version = max((commit.number for commit in self._all_steps()), default=0) + 1
        # Use a power of two so that `Footprint` buckets map onto any commit's buckets by modulo.
        n_buckets = min(
            _MIN_BUCKETS << (size_bytes // _BYTES_PER_BUCKET).bit_length(), _MAX_BUCKETS
        )
        commit = _Commit(
            version, kind, n_buckets, self._root / f"{version:010d}-{kind}-{n_buckets}"
        )
        partition_cols = self._partitions(n_buckets)
        rebalanced = (
            df.select(self.columns)
            .withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
        )
        sorted_df = rebalanced.sortWithinPartitions(*partition_cols, *self._keys)
        sorted_df.write.partitionBy(*partition_cols).parquet(
            (commit.folder / "rows").path
        )
        if self._is_dated:
            bounds = date_bounds(self._scan(commit)).withColumn(
                "bucket", partition_cols["bucket"]
            )
            writer = bounds.hint("rebalance", "bucket").write.partitionBy("bucket")
            writer.parquet((commit.folder / "bounds").path)
        commit.folder.create_marker(_COMMITTED)

    def _all_steps(self) -> list[_Commit]:
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self._root.names()))
        return [_Commit(int(m[1]), m[2], int(m[3]), self._root / m[0]) for m in matches]

    def _current_steps(self) -> list[_Commit]:
        """Return the latest committed snapshot and its active committed deltas, oldest first."""
        active, deltas_merged = [], False
        for commit in reversed(self._all_steps()):
            if (commit.kind == "snapshot" or not deltas_merged) and (
                commit.folder / _COMMITTED
            ).exists():
                active.append(commit)
                deltas_merged = commit.kind == "folded"
                if commit.kind == "snapshot":
                    break
        return active[::-1]


def _in_predicate(expression: str, values: set[int]) -> Column:
    """Build an IN predicate from one SQL string, since ``isin`` makes a JVM call per value."""
    return expr(f"{expression} IN ({', '.join(map(str, values)) or 'NULL'})")
