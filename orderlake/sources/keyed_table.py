"""A keyed table on plain Parquet that holds one row per key and supports upserts and deletes.

A merge writes only the changed rows to a new numbered folder, which becomes visible to readers once it is
committed. A failed merge therefore leaves the table unchanged and is safe to retry. The current rows are
periodically written as a snapshot, after which older folders are neither read nor listed. Each folder is hash
partitioned by the first key column, and a merge reads only the partitions that contain its keys.
Files are never overwritten or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from orderlake.errors import SourceError
from orderlake.operators.dedup import deduplicate_by_rank
from orderlake.operators.joins import union_by_name
from orderlake.session import materialize, new_scratch_dir
from orderlake.sources.files import glob_paths
from orderlake.sources.versions import (
    list_committed_folders,
    read_committed_folders,
    write_and_commit,
)

CHANGE_COLUMN = "_change"
COMMIT_COLUMN = "_commit"
PREVIOUS_COLUMN = "_previous"
PARTITION_COLUMN = "key_partition"
COMMITS_PER_SNAPSHOT = 32
# Batches above SMALL_BATCH keys prefilter the table by key hash, broadcasting at most BROADCAST_HASHES hashes.
SMALL_BATCH = 20_000
BROADCAST_HASHES = 500_000
# Up to this many partitions, each task may write one file per partition. Above it, rows are shuffled by partition first.
FILES_PER_TASK = 32


class _CommitFolder(NamedTuple):
    commit: int
    is_snapshot: bool
    partitions: int
    path: str

    @classmethod
    def at(cls, path: str) -> _CommitFolder:
        commit, kind, partitions, _ = path.rpartition("=")[2].split("-")
        return cls(int(commit), kind == "snapshot", int(partitions), path)


class _CandidateRows(NamedTuple):
    """A superset of the stored rows that match a batch, plus their key ``hashes`` if known and small enough to broadcast."""

    rows: DataFrame
    hashes: DataFrame | None = None


class KeyedTable:
    """A table whose rows are identified by ``keys``, using null-safe equality. Commits are numbered from 1.

    ``partitions`` is fixed when the table is created and defaults to one per cluster core. A batch of ``n`` keys
    reads at most ``n`` partitions. Each change records the previous values of the ``remembered`` columns.
    With ``in_place``, rows are written without repartitioning, which avoids a shuffle but produces more files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        commits_per_snapshot: int = COMMITS_PER_SNAPSHOT,
        partitions: int | None = None,
        remembered: Sequence[str] = (),
        in_place: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.commits_per_snapshot = commits_per_snapshot
        self.partitions = partitions or spark.sparkContext.defaultParallelism
        self.remembered = list(remembered)
        self.in_place = in_place

    @classmethod
    def indexing(cls, df: DataFrame, keys: Sequence[str]) -> KeyedTable:
        """Copy a static table to a scratch directory so that each micro-batch can look up its rows by key."""
        table = cls(
            df.sparkSession,
            new_scratch_dir(df.sparkSession, "index"),
            keys,
            in_place=True,
        )
        table.replace(df)
        return table

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if the table does not exist yet."""
        return max((folder.commit for folder in self._live_folders()), default=0)

    def columns(self) -> list[str]:
        """Return the names of the non-key columns."""
        return self._value_columns(
            self._scan(self._live_folders()[-1:]).drop(
                PREVIOUS_COLUMN, CHANGE_COLUMN, COMMIT_COLUMN
            )
        )

    def read(
        self, as_of: int | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table at commit ``as_of``, by default the latest. Only changed rows need to be shuffled."""
        live_folders = self._live_folders(as_of)
        df = self._narrowed(self._scan(live_folders[:1]), columns)
        if live_folders[1:]:
            changes = self._narrowed(self._scan(live_folders[1:]), columns)
            unchanged = _null_safe_join(
                df, changes.select(*self.keys), self.keys, "left_anti"
            )
            df = unchanged.unionByName(
                self._newest(changes) if live_folders[2:] else changes
            )
        return _drop_deleted_rows(df)

    def find(
        self, lookup_keys: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the keys and ``columns`` of the rows matching ``lookup_keys``, which must include the first key column.

        ``lookup_keys`` is evaluated several times, so it should be materialized or cheap to compute.
        """
        return self._find(self._live_folders(), lookup_keys, columns)

    def changes(self, commit: int) -> DataFrame:
        """Return the rows changed by a merge, with ``_change`` set to ``inserted``, ``updated`` or ``deleted``.

        ``_previous`` holds the previous values of the ``remembered`` columns, and is null for a new key.
        """
        paths = list_committed_folders(
            self.spark, f"{self._folder_prefix(commit)}-changes-*"
        )
        return self._scan([_CommitFolder.at(path) for path in paths]).drop(
            COMMIT_COLUMN
        )

    def merge_newer(self, source: DataFrame, version_column: str) -> None:
        """Upsert ``source``, which must have one row per key. Existing rows are updated only by a higher version."""
        live_folders = self._live_folders()
        lookup_columns = list(dict.fromkeys([version_column, *self.remembered]))
        source = materialize(source) if live_folders else source
        existing = source.limit(0)
        possible_updates = source
        inserts = []
        if live_folders:
            candidates, hashes = self._candidates(
                live_folders, source.select(*self.keys), lookup_columns
            )
            if hashes is None:
                candidates = _null_safe_join(
                    candidates, source.select(*self.keys), self.keys, "left_semi"
                )
            else:
                possible_updates, *inserts = (
                    _filter_by_key_hashes(source, self.keys, hashes, how)
                    for how in ("left_semi", "left_anti")
                )
            existing = self._current(candidates, live_folders)
        old_values = existing.select(*self.keys, struct(*lookup_columns).alias("_old"))
        joined = union_by_name(
            [_null_safe_join(possible_updates, old_values, self.keys, "left"), *inserts]
        )
        is_new = isnull("_old")
        upserts = joined.filter(
            is_new | (col(version_column) > col("_old")[version_column])
        )
        self._commit(
            upserts.select(*source.columns, "_old"),
            when(is_new, "inserted").otherwise("updated"),
            live_folders,
        )

    def merge_recomputed(self, affected_keys: DataFrame, source: DataFrame) -> None:
        """Replace the rows for ``affected_keys`` with ``source``, deleting affected keys that are missing from it."""
        live_folders = self._live_folders()
        columns = self._value_columns(source)
        key = struct(*self.keys).alias("_key")
        values = struct(*columns)
        old_values = (
            self._find(live_folders, affected_keys, columns)
            if live_folders
            else source.limit(0)
        ).select(key, values.alias("_old"))
        differences = old_values.join(
            source.select(key, values.alias("_new")), "_key", "full"
        ).filter("NOT _old <=> _new")
        change_type = (
            when(isnull("_old"), "inserted")
            .when(isnull("_new"), "deleted")
            .otherwise("updated")
        )
        self._commit(
            differences.select("_key.*", "_new.*", "_old", "_new"),
            change_type,
            live_folders,
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df`` in a single commit."""
        self._snapshot(df, *self._next_commit(self._live_folders()))

    def _find(
        self,
        live_folders: Sequence[_CommitFolder],
        lookup_keys: DataFrame,
        columns: Sequence[str] | None,
    ) -> DataFrame:
        candidates = self._candidates(live_folders, lookup_keys, columns).rows
        return self._current(
            _null_safe_join(candidates, lookup_keys, lookup_keys.columns, "left_semi"),
            live_folders,
        )

    def _candidates(
        self,
        live_folders: Sequence[_CommitFolder],
        lookup_keys: DataFrame,
        columns: Sequence[str] | None,
    ) -> _CandidateRows:
        """Prune partitions by ``lookup_keys``. For a large batch, also prefilter commits with few matches by key hash."""
        df = read_committed_folders(
            self.spark, _get_folder_paths(live_folders, self.path), self.path
        )
        partition_ids, key_count = lookup_keys.agg(
            collect_set(self._partition(live_folders[0].partitions)), F.count("*")
        ).first()
        df = df.filter(
            f"{PARTITION_COLUMN} IN ({', '.join(map(str, sorted(partition_ids) or [-1]))})"
        ).drop(PARTITION_COLUMN)
        df = self._narrowed(df, columns)
        # Equal values of different types have different hashes.
        if key_count <= SMALL_BATCH or not set(lookup_keys.dtypes) <= set(df.dtypes):
            return _CandidateRows(df)

        key_hash = xxhash64(*lookup_keys.columns).alias("_hash")
        matches = materialize(
            df.select(key_hash, COMMIT_COLUMN).join(
                lookup_keys.select(key_hash), "_hash", "left_semi"
            )
        )
        match_counts = sorted(
            matches.groupBy(COMMIT_COLUMN)
            .count()
            .select("count", COMMIT_COLUMN)
            .collect()
        )
        running_totals = accumulate(count for count, _ in match_counts)
        large_commits = [
            commit
            for (_, commit), total in zip(match_counts, running_totals)
            if total > BROADCAST_HASHES
        ]
        in_large_commit = (
            col(COMMIT_COLUMN).isin(large_commits) if large_commits else lit(False)
        )
        hashes = matches.filter(~in_large_commit).select("_hash")
        prefiltered = _filter_by_key_hashes(
            df.filter(~in_large_commit), lookup_keys.columns, hashes, "left_semi"
        )
        return (
            _CandidateRows(union_by_name([prefiltered, df.filter(in_large_commit)]))
            if large_commits
            else _CandidateRows(prefiltered, hashes)
        )

    def _narrowed(self, df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
        return (
            df.drop(PREVIOUS_COLUMN)
            if columns is None
            else df.select(*self.keys, *columns, CHANGE_COLUMN, COMMIT_COLUMN)
        )

    def _current(
        self, df: DataFrame, live_folders: Sequence[_CommitFolder]
    ) -> DataFrame:
        return _drop_deleted_rows(self._newest(df) if live_folders[1:] else df)

    def _newest(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_rank(
            df, self.keys, [COMMIT_COLUMN, *self._value_columns(df.drop(COMMIT_COLUMN))]
        )

    def _value_columns(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self.keys]

    def _partition(self, partitions: int) -> Column:
        return (
            pmod(xxhash64(self.keys[0]), partitions).cast("int").alias(PARTITION_COLUMN)
        )

    def _next_commit(self, live_folders: Sequence[_CommitFolder]) -> tuple[int, int]:
        return (
            (live_folders[-1].commit + 1, live_folders[-1].partitions)
            if live_folders
            else (1, self.partitions)
        )

    def _commit(
        self, df: DataFrame, change_type: Column, live_folders: Sequence[_CommitFolder]
    ) -> None:
        commit, partitions = self._next_commit(live_folders)
        if self.remembered:
            previous = struct(
                *(col("_old")[name].alias(name) for name in self.remembered)
            )
            df = df.withColumn(PREVIOUS_COLUMN, when(isnotnull("_old"), previous))
        self._write(
            df.withColumn(CHANGE_COLUMN, change_type).drop("_old", "_new"),
            commit,
            "changes",
            partitions,
        )
        if commit % self.commits_per_snapshot == 0:
            self._snapshot(self.read(), commit, partitions)

    def _snapshot(self, df: DataFrame, commit: int, partitions: int) -> None:
        self._write(
            df.withColumn(CHANGE_COLUMN, lit("inserted")),
            commit,
            "snapshot",
            partitions,
        )

    def _write(self, df: DataFrame, commit: int, kind: str, partitions: int) -> None:
        """Write each attempt to a unique folder, so partial output from a failed attempt is never read."""
        output = df.select(
            "*", lit(commit).alias(COMMIT_COLUMN), self._partition(partitions)
        )
        output = (
            output
            if self.in_place and partitions <= FILES_PER_TASK
            else output.hint("rebalance", PARTITION_COLUMN)
        )
        folder = f"{self._folder_prefix(commit)}-{kind}-{partitions}-{uuid.uuid4().hex}"
        write_and_commit(
            output.sortWithinPartitions(PARTITION_COLUMN, *self.keys),
            folder,
            [PARTITION_COLUMN],
        )

    def _folder_prefix(self, commit: int) -> str:
        """Return a commit's path prefix. Grouping by generation avoids listing every folder to find the latest."""
        return f"{self.path}/generation={commit // COMMITS_PER_SNAPSHOT:08d}/folder={commit:08d}"

    def _scan(self, folders: Sequence[_CommitFolder]) -> DataFrame:
        return read_committed_folders(
            self.spark, _get_folder_paths(folders, self.path), self.path
        ).drop(PARTITION_COLUMN)

    def _live_folders(self, as_of: int | None = None) -> list[_CommitFolder]:
        """List the latest snapshot, if any, and the change folders after it, up to commit ``as_of``."""
        live_folders: list[_CommitFolder] = []
        for generation in reversed(glob_paths(self.spark, f"{self.path}/generation=*")):
            for folder in map(
                _CommitFolder.at,
                reversed(list_committed_folders(self.spark, f"{generation}/folder=*")),
            ):
                if as_of is None or folder.commit <= as_of:
                    live_folders.insert(0, folder)
                    if folder.is_snapshot:
                        return live_folders
        return live_folders


def _get_folder_paths(folders: Sequence[_CommitFolder], table_path: str) -> list[str]:
    if not folders:
        raise SourceError(f"No finished commit in {table_path}")
    return [folder.path for folder in folders]


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.filter(col(CHANGE_COLUMN) != "deleted").drop(CHANGE_COLUMN, COMMIT_COLUMN)


def _filter_by_key_hashes(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join ``df`` on its key hash, broadcasting ``hashes`` to avoid a shuffle."""
    return df.join(broadcast(hashes), xxhash64(*keys) == col("_hash"), how)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how)
