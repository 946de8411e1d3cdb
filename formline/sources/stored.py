"""Output tables with atomic commits, so an interrupted job never leaves a partial update."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formline.operators.joins import equi_join, lookup_join
from formline.sources import files
from formline.sources.csv_files import CSV_OPTIONS

# Folder layout: `write=<version>-<attempt>/part=<partition>`. When partitioning by a column, its name replaces `part`.
_WRITE, _PART = "write", "part"
_FORMAT_OPTIONS = {"parquet": {"compression": "zstd"}, "csv": CSV_OPTIONS}

# Maximum number of keys an upsert broadcasts to avoid shuffling the existing rows.
MAX_BROADCAST_KEYS = 1_000_000


def month_partition_expr(date_column: str) -> str:
    """Return a SQL expression that partitions by month, such as 202405. Null dates map to partition 0."""
    return f"coalesce(year({date_column}) * 100 + month({date_column}), 0)"


def day_partition_expr(date_column: str) -> str:
    """Return a SQL expression that partitions by day, such as 20240531. Null dates map to partition 0."""
    return (
        f"{month_partition_expr(date_column)} * 100 + coalesce(day({date_column}), 0)"
    )


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


@dataclass(frozen=True)
class StoredTable:
    """A table stored as standard Spark output folders plus a manifest of the active ones.

    Every write goes to a new folder and becomes visible once its manifest is added to `_commits`. A job
    that stops before committing leaves the table unchanged, and a job can read the table while rewriting
    it. Data is never deleted: `current_folders` tells a retention job what to keep. Concurrent writers
    are not supported.

    Writes accept an increasing `batch` ID. Batches that are already committed are skipped, so a
    restarted stream or run applies each input exactly once.

    Attributes:
        spark: The Spark session.
        path: The table's root folder.
        partition_by: A low-cardinality column or SQL expression whose values are numbers or plain words.
            Merges rewrite only the affected partitions. If unset, each appended batch is a partition.
        file_format: `parquet` or `csv`.
        rebalance: Whether to shuffle rows by partition before writing. This reduces the number of files
            per partition and splits partitions that are too large for one task.
        sort_by: Columns to sort by within each file of a partition, so that filters on them skip most pages.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"
    rebalance: bool = True
    sort_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._latest()["version"] > 0

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._latest()["batch"]

    def properties(self) -> dict:
        """Return the table properties from the latest commit."""
        return self._latest()["properties"]

    def current_folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active data folders, optionally limited to the given partitions."""
        return self._folders(self._latest(), partitions)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        commit = self._latest()
        if not commit["version"]:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        schema = StructType.fromJson(commit["schema"])
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, **_FORMAT_OPTIONS[self.file_format]
        )
        return reader.load(self._folders(commit, partitions), self.file_format).drop(
            _WRITE, _PART
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return [
            str(row[0])
            for row in rows.selectExpr(self.partition_by).distinct().collect()
        ]

    def replace(
        self, rows: DataFrame, batch: int | None = None, properties: dict | None = None
    ) -> None:
        """Overwrite the table with `rows`, saving `properties` as JSON in the same commit."""
        if base_commit := self._before(batch):
            self._write(rows, batch, base_commit, kept={}, properties=properties)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append `rows` to the table."""
        if base_commit := self._before(batch):
            self._write(rows, batch, base_commit, kept=self._partitions(base_commit))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Overwrite the partitions affected by `changes_df` with `merge_fn(existing_df, changes_df)`.

        `changes_df` is evaluated more than once, so it should be cached or cheap to compute. It must have the
        table's columns or, once the table exists, at least those required by `merge_fn` and the partitioning.
        """
        if not (base_commit := self._before(batch)):
            return
        if not base_commit["version"]:
            self._write(
                merge_fn(changes_df.limit(0), changes_df), batch, base_commit, kept={}
            )
        elif not self.partition_by:
            self._write(merge_fn(self.read(), changes_df), batch, base_commit, kept={})
        elif affected := self.partitions_of(changes_df):
            unchanged = {
                part: folders
                for part, folders in self._partitions(base_commit).items()
                if part not in affected
            }
            self._write(
                merge_fn(self.read(affected), changes_df), batch, base_commit, unchanged
            )

    def upsert(
        self,
        changes_df: DataFrame,
        key_columns: Sequence[str],
        batch: int | None = None,
    ) -> None:
        """Upsert `changes_df`, replacing all existing rows for matching keys and inserting rows for new keys.

        A key's old and new rows must belong to the same partition.
        """

        def replace_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            keys_df = updates_df.select(*key_columns).distinct()
            if keys_df.count() <= MAX_BROADCAST_KEYS:
                return equi_join(
                    existing_df, keys_df.hint("broadcast"), key_columns, "anti"
                ).unionByName(updates_df)
            return lookup_join(
                existing_df, keys_df, key_columns, "anti", spread_by=existing_df.columns
            ).unionByName(updates_df)

        self.merge(changes_df, replace_by_key, batch)

    def _before(self, batch: int | None) -> dict | None:
        """Return the base commit for a write, or None if the batch is already committed."""
        commit = self._latest()
        return commit if batch is None or batch > commit["batch"] else None

    def _latest(self) -> dict:
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        # Versions are contiguous, so exponential search finds the latest without listing potentially years of commits.
        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        if not version:
            return {
                "version": 0,
                "batch": -1,
                "partition_by": self.partition_by,
                "partitions": {},
                "properties": {},
            }
        return json.loads(files.read_text(self.spark, self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"

    def _partitions(self, commit: dict) -> dict[str, list[str]]:
        if commit["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {commit['partition_by']}, not by {self.partition_by}"
            )
        return commit["partitions"]

    def _folders(self, commit: dict, partitions: Collection[str] | None) -> list[str]:
        return [
            f"{self.path}/{folder}"
            for part, folders in commit["partitions"].items()
            if partitions is None or part in partitions
            for folder in folders
        ]

    def _write(
        self,
        rows: DataFrame,
        batch: int | None,
        base_commit: dict,
        kept: dict[str, list],
        properties: dict | None = None,
    ) -> None:
        version = base_commit["version"] + 1
        new_folders = self._write_folder(
            rows, f"{_WRITE}={version:08d}-{uuid.uuid4().hex[:12]}", batch
        )
        commit = {
            "version": version,
            "batch": base_commit["batch"] if batch is None else batch,
            "partition_by": self.partition_by,
            "schema": rows.schema.jsonValue(),
            "properties": properties or base_commit["properties"],
            "partitions": kept
            | {
                part: [*kept.get(part, ()), folder]
                for part, folder in new_folders.items()
            },
        }
        files.write_text(self.spark, self._commit_path(version), json.dumps(commit))

    def _write_folder(
        self, rows: DataFrame, folder: str, batch: int | None
    ) -> dict[str, str]:
        output_path = f"{self.path}/{folder}"
        options = _FORMAT_OPTIONS[self.file_format]
        if not self.partition_by:
            rows.write.save(output_path, self.file_format, **options)
            return {str(batch or 0): folder}
        partition_column = self.partition_by
        if partition_column not in rows.columns:
            partition_column, rows = _PART, rows.selectExpr(
                "*", f"{self.partition_by} AS {_PART}"
            )
        if self.rebalance:
            rows = rows.hint("rebalance", partition_column)
        if self.sort_by:
            rows = rows.sortWithinPartitions(partition_column, *self.sort_by)
        rows.write.save(
            output_path, self.file_format, partitionBy=partition_column, **options
        )
        names = [
            name
            for name in files.list_names(self.spark, output_path)
            if name.startswith(f"{partition_column}=")
        ]
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}
