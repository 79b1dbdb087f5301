"""Merge-on-read upserts for tables stored as plain Parquet files."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from holdfast.sources.schemas import INT
from holdfast.sources.storage import create_marker, list_names, stored_bytes
from holdfast.sources.tables import empty_table

# Maximum number of commits that a read has to merge.
MAX_LIVE_COMMITS = 16


class _Commit(NamedTuple):
    """A commit containing its own batch and the compacted commits from ``covers_from`` onward."""

    number: int
    covers_from: int
    batch: str


class KeyedTable:
    """A single-writer table with one row per key, updated by named batches.

    An upsert writes only the affected keys as a new commit, and commits are merged on read.
    ``merge`` maps a column to the aggregate that merges it, such as a sum; other columns take their
    latest value. At ``MAX_LIVE_COMMITS`` active commits, the next upsert compacts them, back to the
    oldest commit that is no larger than all newer ones combined. This avoids rewriting a large base
    until the accumulated changes match its size.

    A commit becomes visible once its marker file exists. A write that fails before then leaves the
    table unchanged, and a batch name that already has a marker is never reapplied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Mapping[str, Column] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._markers = f"{path}/_commits"
        merge_exprs = {name: F.max_by(name, "_commit") for name in schema.names} | dict(
            merge or {}
        )
        self._folds = [
            merge_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in schema
            if field.name not in keys
        ]

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return not self._commits()

    def has(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return any(commit.batch == batch for commit in self._commits())

    def upsert(self, batch: str, rows: DataFrame) -> None:
        """Upsert ``rows`` unless ``batch`` is already committed. Missing columns become null."""
        commits = self._commits()
        if any(commit.batch == batch for commit in commits):
            return
        commit_number = len(commits)
        to_compact = self._to_absorb(_get_active_commits(commits))
        missing_columns = {
            name: F.lit(None) for name in self._schema.names if name not in rows.columns
        }
        changes_df = (
            rows.withColumns(missing_columns)
            .to(self._schema)
            .withColumn("_commit", F.lit(commit_number))
        )
        if to_compact:
            changes_df = changes_df.unionByName(self._rows(to_compact))
        merged_df = self._fold(changes_df).withColumn("_commit", F.lit(commit_number))
        merged_df.write.mode("overwrite").parquet(self._folder(commit_number))
        covers_from = to_compact[-1].covers_from if to_compact else commit_number
        create_marker(
            self._spark,
            f"{self._markers}/{commit_number}={covers_from}={quote(batch, '')}",
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table at its latest commit, unaffected by later upserts."""
        active_commits = _get_active_commits(self._commits())
        if not active_commits:
            return empty_table(self._spark, self._schema)
        df = self._rows(active_commits)
        return (self._fold(df) if len(active_commits) > 1 else df).select(
            *self._schema.names
        )

    def _commits(self) -> list[_Commit]:
        markers = (name.split("=") for name in list_names(self._spark, self._markers))
        return sorted(
            _Commit(int(n), int(first), unquote(batch)) for n, first, batch in markers
        )

    def _to_absorb(self, live: list[_Commit]) -> list[_Commit]:
        if len(live) < MAX_LIVE_COMMITS:
            return []
        sizes = [
            stored_bytes(self._spark, self._folder(commit.number)) for commit in live
        ]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[:i])
        )
        return live[: max(candidate_indices, default=0) + 1]

    def _rows(self, commits: list[_Commit]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType([*self._schema, StructField("_commit", INT)])
        )
        return reader.parquet(*(self._folder(commit.number) for commit in commits))

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._keys).agg(*self._folds)

    def _folder(self, commit_number: int) -> str:
        return f"{self._path}/commit-{commit_number:010d}"


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been compacted into a later one, newest first."""
    active_commits, end = [], len(commits)
    while end:
        active_commits.append(commits[end - 1])
        end = active_commits[-1].covers_from
    return active_commits
