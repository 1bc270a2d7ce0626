"""A folder of named Parquet tables.

Replacing a table writes a new numbered version alongside the old one, and readers use the latest committed
version. A failed write therefore leaves the table unchanged. Files are never overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from orderlake.errors import SourceError
from orderlake.session import run_concurrently, new_scratch_dir
from orderlake.sources.buckets import BucketSpec
from orderlake.sources.files import glob_paths, write_text
from orderlake.sources.versions import (
    list_committed_folders,
    read_version,
    read_bucket_spec,
    write_and_commit,
)

MONTH_COLUMN = "order_month"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored as subfolders of ``root``, grouped into areas such as ``silver`` or ``gold``.

    ``run`` is a run ID shared across retries. A table that this run has already built from the same inputs is
    reused instead of rewritten, so the ID must change whenever anything else the tables depend on changes.
    """

    spark: SparkSession
    root: str
    run: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory, for runs whose output is temporary."""
        return cls(spark, new_scratch_dir(spark, "warehouse"))

    def area(self, name: str) -> Warehouse:
        return Warehouse(self.spark, self.path(name), self.run)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._versions(name)) or self._is_log(name)

    def read(self, name: str, date_range: tuple[date, date] | None = None) -> DataFrame:
        """Read a table. For tables partitioned by month, ``date_range`` filters on ``date_key`` and prunes partitions."""
        df = self.read_as_stored(name)
        if date_range:
            start, end = date_range
            df = df.filter(
                col(MONTH_COLUMN).between(start.replace(day=1), end)
                & col("date_key").between(start, end)
            )
        return df.drop(MONTH_COLUMN)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table, including any partition column. Raises ``SourceError`` if it does not exist."""
        if versions := self._versions(name):
            return read_version(self.spark, versions[-1])
        if self._is_log(name):
            return self.spark.read.parquet(self.path(name))
        raise SourceError(f"Missing or unfinished tables in {self.root}: {name}")

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read tables written by an upstream job. Raises ``SourceError`` listing any that are missing or uncommitted."""
        if missing := [name for name in names if not self.exists(name)]:
            raise SourceError(
                f"Missing or unfinished tables in {self.root}: {', '.join(missing)}"
            )
        return dict(zip(names, run_concurrently(self.spark, self.read, names)))

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the table's bucket spec, if any."""
        versions = self._versions(name)
        return read_bucket_spec(self.spark, versions[-1]) if versions else None

    def is_current(self, name: str, inputs: Sequence[str]) -> bool:
        """Return whether this ``run`` built the table's latest version from these ``inputs``."""
        versions = self._versions(name) if self.run and inputs else []
        return bool(
            versions
            and glob_paths(self.spark, f"{versions[-1]}/{self._origin(inputs)}")
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        by_month: bool = False,
        buckets: BucketSpec | None = None,
        inputs: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written table.

        ``by_month`` partitions by the month of ``date_key`` and sorts each file by date, so date filters can skip
        files using their statistics. Each task writes its own rows to the month partitions, so no shuffle is needed.
        Unpartitioned tables may use ``buckets``. ``inputs`` identify all upstream data for
        :meth:`is_current`; without them the table is always rewritten.
        """
        if self.is_current(name, inputs):
            return self.read(name)
        latest_version = max(
            (int(folder.rpartition("/v")[2][:8]) for folder in self._versions(name)),
            default=0,
        )
        folder = f"{self.path(name)}/v{latest_version + 1:08d}-{uuid.uuid4().hex}"
        if by_month:
            with_month = df.withColumn(MONTH_COLUMN, trunc("date_key", "month"))
            write_and_commit(
                with_month.sortWithinPartitions(MONTH_COLUMN, "date_key"),
                folder,
                [MONTH_COLUMN],
            )
        else:
            write_and_commit(df, folder, buckets=buckets)
        if self.run and inputs:
            write_text(self.spark, f"{folder}/{self._origin(inputs)}", self.run)
        return read_version(self.spark, folder).drop(MONTH_COLUMN)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        written = run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, written))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a history or log table and return the full table."""
        df.write.mode("append").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def _origin(self, inputs: Sequence[str]) -> str:
        """Return the name of the marker file recording that this run built a version from ``inputs``."""
        return (
            "_origin-"
            + hashlib.sha256(
                json.dumps([self.run, *sorted(inputs)]).encode()
            ).hexdigest()
        )

    def _versions(self, name: str) -> list[str]:
        return list_committed_folders(self.spark, f"{self.path(name)}/v[0-9]*")

    def _is_log(self, name: str) -> bool:
        """Return whether a batch or streaming job has appended directly to the table's folder."""
        return bool(
            glob_paths(self.spark, f"{self.path(name)}/{{_SUCCESS,_spark_metadata}}")
        )
