"""Skew-aware window functions that split hot groups across tasks and still give exact results."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_json, get, lit, when
from pyspark.sql.types import ArrayType

from formline.functions.expressions import (
    array_of,
    with_expressions,
    aliased_columns,
    struct_of,
)
from formline.operators.joins import equi_join
from formline.operators.skew import HotKeys, find_hot_keys, key_hash
from formline.sources.scratch import materialize

_SPLIT_COLUMN = "_piece"
_SAMPLES_PER_SPLIT = 20


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    running: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running sums and group-level aggregates to every row, shuffling the rows once.

    Without hot keys this is a plain window. Hot groups are divided into contiguous splits that are
    windowed separately. The sums of preceding splits and the group aggregates are then joined back
    from broadcast tables with at most one row per split. Hot key detection bounds the number of splits.

    Args:
        df: The input, which should have only the required columns. Hot groups are read up to three times,
            so if there are any, the input is materialized first unless it is `hot.source` itself.
        keys: Partition columns. Nulls are treated as equal.
        order_by: Columns that order each group without ties, ascending with nulls first.
        running: Maps each output column name to a non-null expression to sum up to and including the current row.
        totals: Maps each output column name to a fixed-size aggregate over the whole group.
        hot: Precomputed hot keys, if available. Their source must also have the `order_by` columns.
    """
    running, totals = running or {}, totals or {}
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return _apply_window(df, keys, order_by, running, totals)

    if df is not hot.source:
        df = materialize(df, "hot-groups")
    split_df = df.withColumn(
        _SPLIT_COLUMN,
        when(F.expr(hot.contains(keys)), _split_index(hot, keys, order_by)),
    )
    hot_df = split_df.filter(hot.contains(keys))
    result_df = _apply_window(
        split_df, [*keys, _SPLIT_COLUMN], order_by, running, totals
    )
    if running:
        result_df = _add_prior_split_sums(result_df, hot_df, keys, running)
    if totals:
        result_df = _apply_group_totals(result_df, hot_df, keys, totals)
    return result_df.drop(_SPLIT_COLUMN)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1, computed in parallel. `order_by` must have no ties."""
    split_df = df.withColumn(
        _SPLIT_COLUMN, _split_index(find_hot_keys(df, ()), (), order_by)
    )
    split_sizes = dict(split_df.groupBy(_SPLIT_COLUMN).count().collect())
    offsets = accumulate(
        (
            split_sizes.get(split_id, 0)
            for split_id in range(max(split_sizes, default=0))
        ),
        initial=0,
    )
    local_row_number = f"row_number() OVER (PARTITION BY {_SPLIT_COLUMN} ORDER BY {', '.join(order_by)})"
    global_row_number = f"{array_of(f'{offset}L' for offset in offsets)}[{_SPLIT_COLUMN}] + {local_row_number}"
    return with_expressions(split_df, **{output_col: global_row_number}).drop(
        _SPLIT_COLUMN
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    n: int = 1,
    position: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per group by an ORDER BY list, adding a rank column named `position` if given.

    Spark also applies this limit on the map side, so hot groups are reduced before the shuffle.
    """
    rank_col = position or "_position"
    ranked_df = with_expressions(
        df,
        **{
            rank_col: f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
        },
    )
    top_df = ranked_df.filter(f"{rank_col} <= {n}")
    return (
        with_expressions(top_df, **{rank_col: f"bigint({rank_col})"})
        if position
        else top_df.drop(rank_col)
    )


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    # Both frames use the same ordering so that they share one sort.
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return with_expressions(
        df,
        **{
            name: f"sum({expr}) OVER ({window_prefix} CURRENT ROW)"
            for name, expr in running.items()
        },
        **{
            name: f"{aggregate} OVER ({window_prefix} UNBOUNDED FOLLOWING)"
            for name, aggregate in totals.items()
        },
    )


def _split_index(hot: HotKeys, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return each row's split index: the number of sampled range boundaries at or before it, by binary search."""
    sort_key = struct_of([f"{key_hash(keys)} AS _key", *order_by])
    sort_keys_df = hot.source.filter(hot.contains(keys)).selectExpr(
        f"{sort_key} AS place"
    )
    sample_fraction = min(_SAMPLES_PER_SPLIT / hot.piece_rows, 1.0)
    sample_limit = (
        2 * round(sample_fraction * sum(hot.rows_by_hash.values())) + _SAMPLES_PER_SPLIT
    )
    sample = (
        sort_keys_df.sample(fraction=sample_fraction, seed=0)
        .orderBy("place")
        .selectExpr("to_json(place)")
        .take(sample_limit)
    )

    stride = round(sample_fraction * hot.piece_rows)
    json_boundaries = [row[0] for row in sample[stride::stride]]
    boundaries = from_json(
        lit(f"[{','.join(json_boundaries)}]"),
        ArrayType(sort_keys_df.schema["place"].dataType),
    )
    steps = [2**power for power in range(len(json_boundaries).bit_length(), -1, -1)]
    return F.aggregate(
        lit(steps),
        lit(0),
        lambda acc, step: acc
        + when(get(boundaries, acc + step - 1) <= F.expr(sort_key), step).otherwise(0),
    )


def _add_prior_split_sums(
    windowed_df: DataFrame,
    hot_df: DataFrame,
    keys: Sequence[str],
    running: Mapping[str, str],
) -> DataFrame:
    prior_splits_window = f"PARTITION BY {', '.join(keys)} ORDER BY {_SPLIT_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        hot_df.groupBy(*keys, _SPLIT_COLUMN)
        .agg(
            *aliased_columns(**{name: f"sum({expr})" for name, expr in running.items()})
        )
        .selectExpr(
            *keys,
            _SPLIT_COLUMN,
            *(
                f"sum({name}) OVER ({prior_splits_window}) AS _before_{name}"
                for name in running
            ),
        )
    )
    joined_df = equi_join(
        windowed_df,
        broadcast(offsets_df),
        [*keys, _SPLIT_COLUMN],
        "left",
        match_nulls=True,
    )
    adjusted_df = with_expressions(
        joined_df, **{name: f"{name} + coalesce(_before_{name}, 0)" for name in running}
    )
    return adjusted_df.drop(*(f"_before_{name}" for name in running))


def _apply_group_totals(
    windowed_df: DataFrame,
    hot_df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    aggregates = struct_of(
        f"{aggregate} AS {name}" for name, aggregate in totals.items()
    )
    totals_df = hot_df.groupBy(*keys).agg(*aliased_columns(_whole=aggregates))
    joined_df = equi_join(
        windowed_df, broadcast(totals_df), keys, "left", match_nulls=True
    )
    return with_expressions(
        joined_df,
        **{name: f"if(_whole IS NULL, {name}, _whole.{name})" for name in totals},
    ).drop("_whole")
