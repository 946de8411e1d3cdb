"""Detect hot keys, which have too many rows for a single task.

Adaptive query execution never splits a window partition, or a join whose other side was just aggregated.
Windows and lookup joins therefore sample the key columns first and handle hot keys separately.
Sampling only affects partitioning: results are exact regardless of which keys are flagged as hot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Config key and default for the minimum row count at which a group is worth splitting.
MIN_HOT_ROWS_SETTING = "spark.formline.minHotRows"
MIN_HOT_ROWS = 10_000

# Caps the number of hot keys and splits, which bounds the data collected or broadcast for them.
MAX_SPLITS = 40_000

# Splits are hash-partitioned, so they must be small enough for one task to handle several.
_SPLITS_PER_TASK = 8

# Expected number of sampled rows for the smallest hot key.
_MIN_HOT_KEY_SAMPLES = 40


@dataclass(frozen=True)
class HotKeys:
    """The result of hot key detection.

    Attributes:
        source: The DataFrame that was sampled.
        rows_by_hash: Estimated row count of each hot key, by key hash.
        piece_rows: Target row count for each split of a hot key.
        total: Estimated total row count.
    """

    source: DataFrame
    rows_by_hash: dict[int, float]
    piece_rows: float
    total: int = 0

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    def contains(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate that matches hot keys. `keys` must have the same types as the sampled columns."""
        return f"{key_hash(keys)} IN ({', '.join(f'{hash_value}L' for hash_value in self.rows_by_hash)})"

    def pieces(self, keys: Sequence[str]) -> str:
        """Return a SQL expression for a hot key's number of splits."""
        split_counts = ", ".join(
            f"{hash_value}L, {int(row_count // self.piece_rows) + 1}"
            for hash_value, row_count in self.rows_by_hash.items()
        )
        return f"element_at(map({split_counts}), {key_hash(keys)})"


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression for a 64-bit hash of the key columns, or a constant if there are none."""
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> HotKeys:
    """Sample `df` to find keys with more rows than the average shuffle partition.

    Runs one job that reads only the key columns. Pass the cheapest DataFrame with the right key
    distribution, such as the scan that feeds a join. `at_most` is a known upper bound on rows per key;
    if it is below the hot key threshold, the job is skipped.
    """
    if not keys:
        total_rows = df.count()
        return HotKeys(
            df,
            {0: total_rows},
            _compute_rows_per_split(total_rows, _get_task_count(df)),
            total_rows,
        )
    if at_most is not None and at_most < _get_min_hot_rows(df):
        return HotKeys(df, {}, _get_min_hot_rows(df))
    return find_hot_key_sets(df, [keys])[0]


def find_hot_key_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[HotKeys]:
    """Find hot keys for several non-empty sets of key columns in a single pass. See `find_hot_keys`."""
    num_tasks = _get_task_count(df)
    min_rows = _get_min_hot_rows(df)
    sample_fraction = min(_MIN_HOT_KEY_SAMPLES / min_rows, 1.0)
    largest_groups = (
        df.selectExpr(f"array({', '.join(map(key_hash, key_sets))}) AS keys")
        .sample(fraction=sample_fraction, seed=0)
        .selectExpr("posexplode(keys) AS (key_set, key)")
        .groupingSets([["key_set", "key"], []], "key_set", "key")
        .count()
        .selectExpr("key_set", "key", f"count / {sample_fraction}D AS size")
        .filter(f"size >= {min_rows}")
        .orderBy("size", ascending=False)
        .take(len(key_sets) * num_tasks + 1)
    )
    total_rows = sum(
        size for key_set, _, size in largest_groups if key_set is None
    ) / len(key_sets)
    results = [
        HotKeys(
            df, {}, _compute_rows_per_split(total_rows, num_tasks), round(total_rows)
        )
        for _ in key_sets
    ]
    for key_set, key, size in sorted(
        row for row in largest_groups if row.key_set is not None
    ):
        if size >= total_rows / num_tasks:
            results[key_set].rows_by_hash[key] = size
    return results


def _get_task_count(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df), MAX_SPLITS)


def _get_min_hot_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))


def _compute_rows_per_split(total_rows: float, num_tasks: int) -> float:
    return max(total_rows / min(_SPLITS_PER_TASK * num_tasks, MAX_SPLITS), 1.0)
