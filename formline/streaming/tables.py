"""Indexed tables and change logs for streaming, whose per-batch cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from formline.functions.expressions import with_expressions
from formline.operators.skew import key_hash
from formline.operators.windows import with_window_aggregates
from formline.sources.scratch import scratch_scope
from formline.sources.stored import StoredTable, day_partition_expr

BATCH_COLUMN = "batch"

_BUCKET_COLUMN = "key_bucket"
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class IndexedTable:
    """A table partitioned by day and sorted by key hash bucket, so that a lookup reads only a few pages.

    Attributes:
        table: The underlying table. This class sets its partitioning and sort order.
        day: The date column to partition by, or None if lookups do not filter by date.
        key: The lookup key columns within a day.
    """

    table: StoredTable
    day: str | None
    key: Sequence[str]

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append `rows` to the table."""
        self._laid_out().append(
            with_expressions(rows, **{_BUCKET_COLUMN: self._bucket}), batch
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._laid_out().replace(
            with_expressions(rows, **{_BUCKET_COLUMN: self._bucket})
        )

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.table.read().drop(_BUCKET_COLUMN)

    def near(self, keys_df: DataFrame, date_column: str | None = None) -> DataFrame:
        """Return candidate matches for `keys_df`, pruned by key bucket and, if given, by its `date_column`.

        The data collected to the driver is bounded by the number of distinct dates and buckets.
        """
        partition_expr = day_partition_expr(date_column) if date_column else "0"
        buckets, partitions = keys_df.selectExpr(
            f"collect_set({self._bucket})", f"collect_set(string({partition_expr}))"
        ).first()
        df = self.table.read(set(partitions) if date_column else None)
        return df.filter(
            f"{_BUCKET_COLUMN} IN ({', '.join(map(str, sorted(buckets))) or 'NULL'})"
        ).drop(_BUCKET_COLUMN)

    def compact(self) -> None:
        """Compact the per-batch folders into one folder per partition."""
        self.replace(self.read())

    @property
    def _bucket(self) -> str:
        return f"int(pmod({key_hash(self.key)}, {_NUM_BUCKETS}))"

    def _laid_out(self) -> StoredTable:
        partition_expr = (
            day_partition_expr(self.day) if self.day else f"{_BUCKET_COLUMN} DIV 256"
        )
        return replace(
            self.table, partition_by=partition_expr, sort_by=[_BUCKET_COLUMN]
        )


@dataclass(frozen=True)
class ChangeLog:
    """A keyed merge-on-read table. Batches only append changes, which are resolved on read or by `compact`.

    Attributes:
        changes: The table that stores the changes, each tagged with its `batch` ID.
        resolve: Reduces changes to the current rows. Its output must have the same schema and be valid input again.
    """

    changes: StoredTable | IndexedTable
    resolve: Callable[[DataFrame], DataFrame]

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Append a batch's inserts and updates to the log."""
        self.changes.append(
            with_expressions(rows, **{BATCH_COLUMN: f"{batch}L"}), batch
        )

    def read(self) -> DataFrame:
        """Resolve the log and return the current rows."""
        return self.resolve(self.changes.read()).drop(BATCH_COLUMN)

    @scratch_scope()
    def compact(self) -> None:
        """Rewrite the log with only its current rows to speed up later reads."""
        self.changes.replace(self.resolve(self.changes.read()))


def make_latest_batch_resolver(
    key_columns: Sequence[str], id_columns: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Build a resolver that keeps each key's rows from its latest batch. `id_columns` identify rows within a key."""

    def resolve(changes_df: DataFrame) -> DataFrame:
        windowed_df = with_window_aggregates(
            changes_df,
            key_columns,
            [BATCH_COLUMN, *id_columns],
            totals={"_newest": f"max({BATCH_COLUMN})"},
        )
        return windowed_df.filter(f"{BATCH_COLUMN} = _newest").drop("_newest")

    return resolve
