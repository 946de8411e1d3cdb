"""Many-to-one joins that handle data skew by salting hot keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from formline.operators.sizing import compute_task_count
from formline.operators.skew import HotKeys, find_hot_keys, key_hash
from formline.sources.scratch import cached

_SALT_COLUMN = "_salt"

# Maximum number of 8-byte key hashes that `prefilter_by_keys` will broadcast.
MAX_BROADCAST_HASHES = 2_000_000

_MAX_CACHED_ROWS_PER_TASK = 5_000_000

# Lets a join skip the shuffle when its inputs are already partitioned by a subset of the join keys.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

JoinType = Literal["left", "inner", "semi", "anti"]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    *,
    match_nulls: bool = False,
    spread_by: Sequence[str] = ("entry_id",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, salting hot keys to spread them across tasks.

    Args:
        rows: The "many" side of the join.
        lookup_df: The "one" side of the join, with the same key column names.
        keys: Join key columns.
        how: Join type.
        match_nulls: Whether to compare keys with null-safe equality.
        spread_by: Columns that distinguish rows with the same key. The salt is their hash rather than a
            random number, so a retried task sends every row to the same partition.
        hot: Precomputed hot keys of `rows`, if available.
    """
    if hot is None:
        hot = find_hot_keys(rows, keys)
    if not hot:
        return equi_join(rows, lookup_df, keys, how, match_nulls=match_nulls)
    salted_df = _salt_hot_keys(rows, keys, hot, spread_by)
    replicated_df = _replicate_for_salts(lookup_df, keys, hot)
    return equi_join(
        salted_df, replicated_df, [*keys, _SALT_COLUMN], how, match_nulls=match_nulls
    ).drop(_SALT_COLUMN)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs an inner `lookup_join` of `rows` to a given table, for use in iterative jobs.

    The rows are salted, partitioned and cached once, so each join shuffles only the lookup table.
    """
    hot = find_hot_keys(rows, keys)
    join_keys = [*keys, _SALT_COLUMN] if hot else keys
    salted_df = _salt_hot_keys(rows, keys, hot, spread_by) if hot else rows
    num_partitions = compute_task_count(
        rows.sparkSession, rows.count(), least=1, most=_MAX_CACHED_ROWS_PER_TASK
    )
    with cached(salted_df.repartition(num_partitions, *join_keys)) as cached_df:
        # Spark can only reuse a cache's partitioning after the cache is materialized.
        cached_df.count()

        def join(lookup_df: DataFrame) -> DataFrame:
            replicated_df = (
                _replicate_for_salts(lookup_df, keys, hot) if hot else lookup_df
            )
            return equi_join(
                cached_df,
                replicated_df.repartition(num_partitions, *join_keys).hint(
                    "shuffle_hash"
                ),
                join_keys,
                "inner",
            ).drop(_SALT_COLUMN)

        yield join


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on columns with the same names, optionally null-safe, preserving the left side's column order."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def prefilter_by_keys(
    rows: DataFrame, keys: Sequence[str], wanted: DataFrame
) -> DataFrame:
    """Drop rows that cannot match `wanted` before any shuffle, using a broadcast semi join on key hashes.

    `wanted` must contain only the key columns, in the order of `keys`. If it has too many rows to
    broadcast, the input is returned unchanged and filtering is left to the downstream join.
    """
    if wanted.count() > MAX_BROADCAST_HASHES:
        return rows
    hashes_df = wanted.selectExpr(f"{key_hash(wanted.columns)} AS _wanted")
    return rows.join(broadcast(hashes_df), expr(f"{key_hash(keys)} = _wanted"), "semi")


def _salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys, spread_by: Sequence[str]
) -> DataFrame:
    """Add a salt column that distributes each hot key's rows across splits. Other keys get salt 0."""
    salt_expr = f"if({hot.contains(keys)}, int(pmod({key_hash(spread_by)}, {hot.pieces(keys)})), 0)"
    return rows.selectExpr("*", f"{salt_expr} AS {_SALT_COLUMN}")


def _replicate_for_salts(
    lookup_df: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Replicate each lookup row once per salt value that `_salt_hot_keys` can assign to its key."""
    salts_expr = (
        f"if({hot.contains(keys)}, sequence(0, {hot.pieces(keys)} - 1), array(0))"
    )
    return lookup_df.selectExpr("*", f"explode({salts_expr}) AS {_SALT_COLUMN}")
