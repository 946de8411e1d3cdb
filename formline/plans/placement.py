"""Co-partitioned joins that add computed columns to the wide, text-heavy entry rows in a single shuffle."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from formline.functions.expressions import with_expressions, aliased_columns
from formline.operators.joins import JoinType, equi_join
from formline.operators.sizing import compute_task_count
from formline.operators.skew import HotKeys, find_hot_keys, key_hash
from formline.schema import RACE_KEY
from formline.sources.stored import month_partition_expr

SLOT_COLUMN = "_slot"

# Entries are about 20 times larger in memory than on disk. Larger input splits would spill during the shuffle write.
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

_ROWS_PER_TASK = (5_000, 80_000)


@dataclass(frozen=True)
class Placement:
    """A scheme that assigns entries to evenly sized partitions of adjacent months, splitting only hot races.

    Most of an entry's data is repeated across its race, so co-locating a race's rows greatly improves compression
    in both the shuffle and the output files. Rows are also already clustered for writes partitioned by month.

    Attributes:
        slot: SQL expression that computes a row's partition ID from its race key and `entry_id`.
        tasks: The number of partitions, each processed by one task.
    """

    slot: str
    tasks: int

    @classmethod
    def of(cls, entries_df: DataFrame, hot_keys: HotKeys | None = None) -> "Placement":
        """Size the partitions from the key columns and `hot_keys`, if known. Collects only one row count per month."""
        month_expr = month_partition_expr("race_date")
        rows_per_month = dict(
            entries_df.groupBy(*aliased_columns(month=month_expr)).count().collect()
        )
        hash_expr = key_hash(RACE_KEY)
        if hot_keys is None:
            hot_keys = find_hot_keys(
                entries_df, RACE_KEY, at_most=max(rows_per_month.values(), default=0)
            )
        if hot_keys:
            hash_expr = (
                f"if({hot_keys.contains(RACE_KEY)}, xxhash64(entry_id), {hash_expr})"
            )
        # Use at least two partitions, because Spark may reshuffle a single partition before a join.
        num_partitions = max(
            2,
            compute_task_count(
                entries_df.sparkSession, sum(rows_per_month.values()), *_ROWS_PER_TASK
            ),
        )
        # Give the months consecutive ranges sized by row count, then hash each race into its month's range.
        month_counts = sorted(rows_per_month.items()) or [(0, 1)]
        *offsets, total_rows = accumulate(
            (count for _, count in month_counts), initial=0
        )
        offset_pairs = ", ".join(
            f"{month}, {offset}L"
            for (month, _), offset in zip(month_counts, offsets, strict=True)
        )
        count_pairs = ", ".join(f"{month}, {count}L" for month, count in month_counts)
        position_expr = f"coalesce(map({offset_pairs})[{month_expr}] + pmod({hash_expr}, map({count_pairs})[{month_expr}]), pmod({hash_expr}, {total_rows}))"
        return cls(
            f"int({position_expr} * {num_partitions} DIV {total_rows})", num_partitions
        )

    def attach(
        self, entries_df: DataFrame, *value_dfs: DataFrame, how: JoinType = "inner"
    ) -> DataFrame:
        """Join narrow tables that have `entry_id` and the race key to the entries. Run under `COPARTITIONED_JOIN_CONF`."""
        return self.gather(entries_df, *value_dfs, how=how).selectExpr(
            "entry_id", f"* EXCEPT (entry_id, {SLOT_COLUMN})"
        )

    def gather(
        self, entries_df: DataFrame, *value_dfs: DataFrame, how: JoinType = "inner"
    ) -> DataFrame:
        """Join like `attach`, but keep `SLOT_COLUMN`. Windows with it among their partition keys need no shuffle."""
        joined_df = self._placed(entries_df)
        for value_df in value_dfs:
            partitioned_df = self._placed(value_df).drop(*RACE_KEY).hint("shuffle_hash")
            joined_df = equi_join(
                joined_df, partitioned_df, [SLOT_COLUMN, "entry_id"], how
            )
        return joined_df

    def _placed(self, df: DataFrame) -> DataFrame:
        return with_expressions(df, **{SLOT_COLUMN: self.slot}).repartitionById(
            self.tasks, SLOT_COLUMN
        )
