"""Look up columns from a runner's previous starts and from its opponents in the same race."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from formline.functions.expressions import array_of, aliased_columns, struct_of
from formline.functions.racing import HAS_ENTRY_KEY, HAS_RACE_KEY
from formline.operators.buckets import apply_to_buckets, find_last_match_indices
from formline.operators.joins import lookup_join
from formline.operators.skew import HotKeys, find_hot_keys
from formline.operators.windows import top_n_per_group, with_window_aggregates
from formline.schema import ENTRY_KEY, PREVIOUS_START_KEY, PREVIOUS_RACE_KEY, RACE_KEY
from formline.sources.scratch import materialize

# Opponent attributes that are available before the race.
OPPONENT_COLUMNS = (
    "horse_name",
    "dollar_odds",
    "rank_in_odds",
    "trainer_win_pct",
    "days_since_last_race",
    *PREVIOUS_RACE_KEY,
)

_ROWS_PER_BATCH = 5_000


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by entry key, keeping the highest `entry_id`. Rows with an incomplete key are dropped."""
    return top_n_per_group(entries.filter(HAS_ENTRY_KEY), ENTRY_KEY, "entry_id DESC")


def get_latest_races(entries: DataFrame) -> DataFrame:
    """Return the row with the highest `entry_id` per complete race key, for reading race-level columns."""
    return top_n_per_group(entries.filter(HAS_RACE_KEY), RACE_KEY, "entry_id DESC")


def build_previous_start_lookup(
    starts: DataFrame,
    value_columns: Sequence[str],
    prefix: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a lookup table by renaming the entry key to the previous-start key and prefixing the value columns."""
    return starts.selectExpr(
        *(
            f"{key} AS {previous_key}"
            for key, previous_key in zip(ENTRY_KEY, PREVIOUS_START_KEY, strict=True)
        ),
        *(f"{name} AS {prefix}{name}" for name in value_columns),
        *keep,
    )


def with_previous_starts(
    runners: DataFrame,
    history: DataFrame,
    value_columns: Sequence[str],
    lags: int = 1,
    *,
    row_id: str = "entry_id",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Look up each runner's previous-start key in the history and add the matched values as `recent_0_*`.

    Each further lag uses the matched start's previous-start key. An unmatched lag and all later lags are null,
    even if the horse has other starts in the history. Dates are not validated, and rows are never added or dropped.

    Args:
        runners: Entries or card rows.
        history: Historical entries to look up starts in.
        value_columns: History columns to add.
        lags: Number of previous starts to look up.
        row_id: A column that uniquely identifies each runner.
        hot: Precomputed hot previous-start keys of the runners, if available.
    """
    if lags < 1:
        return runners
    if lags == 1:
        return _with_previous_starts_joined(
            runners, history, value_columns, lags, row_id, hot
        )
    # Every lag belongs to the same horse, so one shuffle by horse covers any number of lags.
    horse_key = ["horse_name"]
    hot_horses = find_hot_keys(
        runners.select(*horse_key).union(history.select(*horse_key)), horse_key
    )
    if not hot_horses:
        return _with_previous_starts_bucketed(
            runners, history, value_columns, lags, hot_horses.total
        )
    is_hot = hot_horses.contains(horse_key)
    non_hot_result = _with_previous_starts_bucketed(
        runners.filter(f"NOT {is_hot}"),
        history.filter(f"NOT {is_hot}"),
        value_columns,
        lags,
        hot_horses.total,
    )
    return non_hot_result.unionByName(
        _with_previous_starts_joined(
            runners.filter(is_hot),
            history.filter(is_hot),
            value_columns,
            lags,
            row_id,
            hot,
        )
    )


def _with_previous_starts_bucketed(
    runners: DataFrame,
    history: DataFrame,
    value_columns: Sequence[str],
    lags: int,
    row_count: int,
) -> DataFrame:
    """Implement `with_previous_starts` using Arrow lookups on rows bucketed by horse."""
    starts = history.filter(HAS_ENTRY_KEY).select(
        *dict.fromkeys(["entry_id", *ENTRY_KEY, *PREVIOUS_START_KEY, *value_columns])
    )
    schema = _extend_schema(
        runners, history, value_columns, [f"recent_{lag}_" for lag in range(lags)]
    )

    def append_lag_columns(
        runner_bucket: pa.Table, history_bucket: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        entry_keys = history_bucket.select(ENTRY_KEY)
        sort_indices = pc.sort_indices(history_bucket["entry_id"])
        previous_indices = find_last_match_indices(
            history_bucket.select(PREVIOUS_START_KEY), entry_keys, sort_indices
        )
        match_indices = [
            find_last_match_indices(
                runner_bucket.select(PREVIOUS_START_KEY), entry_keys, sort_indices
            )
        ]
        while len(match_indices) < lags:
            match_indices.append(previous_indices.take(match_indices[-1]))
        return _append_lookup_columns(
            runner_bucket,
            history_bucket.select(value_columns),
            match_indices,
            schema.names,
        )

    return apply_to_buckets(
        [runners, starts], ["horse_name"], append_lag_columns, schema, row_count
    )


def _with_previous_starts_joined(
    runners: DataFrame,
    history: DataFrame,
    value_columns: Sequence[str],
    lags: int,
    row_id: str,
    hot: HotKeys | None,
) -> DataFrame:
    """Implement `with_previous_starts` using one join per lag, which handles any number of starts per horse."""
    starts = get_latest_entries(history)
    lookup = build_previous_start_lookup(starts, value_columns, f"recent_{lags - 1}_")
    if lags > 1:
        # Start from the oldest lag so every join uses a row's own previous-start key and hot keys are detected only once.
        hot_in_history = find_hot_keys(history, PREVIOUS_START_KEY)
        for lag in reversed(range(lags - 1)):
            joined = lookup_join(starts, lookup, PREVIOUS_START_KEY, hot=hot_in_history)
            lookup = build_previous_start_lookup(
                joined,
                value_columns,
                f"recent_{lag}_",
                keep=lookup.columns[len(PREVIOUS_START_KEY) :],
            )
    return lookup_join(runners, lookup, PREVIOUS_START_KEY, spread_by=[row_id], hot=hot)


def with_opponents(
    runners: DataFrame,
    value_columns: Sequence[str],
    num_opponents: int = 4,
    *,
    field: Sequence[str] = RACE_KEY,
    row_id: str = "entry_id",
    hot: HotKeys | None = None,
    wide: bool = False,
) -> DataFrame:
    """Add the values of the `num_opponents` best-ranked other runners in the field as `opp_1_*`, `opp_2_*` and so on.

    Runners with a null `rank_in_odds` are never selected as opponents, and unfilled slots are null.
    Only the top `num_opponents + 1` favourites are collected, regardless of field size. To include opponents'
    previous starts, call `with_previous_starts` first and list the resulting columns in `value_columns`.
    With `wide`, field keys must be complete, and rows are shuffled in compressed buckets unless their field key is hot.
    """
    if num_opponents < 1 or not value_columns:
        return runners
    if wide:
        return _with_opponents_bucketed(
            runners, value_columns, num_opponents, field, row_id, hot
        )
    favourite_aggregates = _build_favourite_aggregates(value_columns, num_opponents + 1)
    windowed = with_window_aggregates(
        runners, field, [row_id], totals=favourite_aggregates, hot=hot
    )
    return windowed.selectExpr(
        f"* EXCEPT ({', '.join(favourite_aggregates)})",
        *(
            f"if(rank_in_odds <= {slot}, _favourite_{slot + 1}.{name}, _favourite_{slot}.{name}) AS opp_{slot}_{name}"
            for slot in range(1, num_opponents + 1)
            for name in value_columns
        ),
    )


def with_favourites(
    runners: DataFrame,
    num_favourites: int,
    value_columns: Sequence[str] = OPPONENT_COLUMNS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add parallel `favourite_*` arrays of the race's top `num_favourites` runners; empty if no runner has odds."""
    favourite_aggregates = _build_favourite_aggregates(value_columns, num_favourites)
    favourites_expr = f"array_compact({array_of(favourite_aggregates)})"
    return with_window_aggregates(
        runners, RACE_KEY, ["entry_id"], totals=favourite_aggregates, hot=hot
    ).selectExpr(
        f"* EXCEPT ({', '.join(favourite_aggregates)})",
        *(f"{favourites_expr}.{name} AS favourite_{name}" for name in value_columns),
    )


def collect_field_arrays(
    runners: DataFrame, value_columns: Sequence[str] = OPPONENT_COLUMNS
) -> DataFrame:
    """Return one row per race with parallel `all_*` arrays of its runners, sorted by odds with nulls first.

    Intended for reporting, as row size grows with field size. The feature jobs use `with_opponents` instead.
    """
    runner_struct = struct_of(
        ["dollar_odds AS _odds", "entry_id AS _id", *value_columns]
    )
    races = runners.groupBy(*RACE_KEY).agg(
        *aliased_columns(field=f"sort_array(collect_list({runner_struct}))")
    )
    return races.selectExpr(
        *RACE_KEY, *(f"field.{name} AS all_{name}" for name in value_columns)
    )


def _with_opponents_bucketed(
    runners: DataFrame,
    value_columns: Sequence[str],
    num_opponents: int,
    field: Sequence[str],
    row_id: str,
    hot: HotKeys | None,
) -> DataFrame:
    """Implement `with_opponents` on rows bucketed by field key. Hot keys fall back to chunked window aggregation."""
    hot = find_hot_keys(runners, field) if hot is None else hot
    slots = range(1, num_opponents + 1)
    schema = _extend_schema(
        runners, runners, value_columns, [f"opp_{slot}_" for slot in slots]
    )

    def append_opponent_columns(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
        rank_keys = bucket.select([*field, "rank_in_odds"])
        sort_indices = pc.sort_indices(bucket, [(row_id, "descending")])
        skip_self_masks = (
            pc.less_equal(bucket["rank_in_odds"], slot).fill_null(False)
            for slot in slots
        )
        opponent_ranks = (
            pc.if_else(skip_self, slot + 1, slot)
            for slot, skip_self in zip(slots, skip_self_masks, strict=True)
        )
        match_indices = [
            find_last_match_indices(
                bucket.select(field).append_column("_wanted", rank),
                rank_keys,
                sort_indices,
            )
            for rank in opponent_ranks
        ]
        return _append_lookup_columns(
            bucket, bucket.select(value_columns), match_indices, schema.names
        )

    if not hot:
        return apply_to_buckets(
            [runners], field, append_opponent_columns, schema, hot.total
        )
    runners = materialize(runners, "runners")
    is_hot = hot.contains(field)
    hot_runners = runners.filter(is_hot)
    hot_result = with_opponents(
        hot_runners,
        value_columns,
        num_opponents,
        field=field,
        row_id=row_id,
        hot=replace(hot, source=hot_runners),
    )
    return apply_to_buckets(
        [runners.filter(f"NOT {is_hot}")],
        field,
        append_opponent_columns,
        schema,
        hot.total,
    ).unionByName(hot_result)


def _extend_schema(
    df: DataFrame,
    source: DataFrame,
    value_columns: Sequence[str],
    prefixes: Sequence[str],
) -> StructType:
    """Return the schema of `df` extended with the value columns of `source`, once per prefix."""
    new_fields = (
        StructField(f"{prefix}{name}", source.schema[name].dataType)
        for prefix in prefixes
        for name in value_columns
    )
    return StructType([*df.schema, *new_fields])


def _append_lookup_columns(
    table: pa.Table,
    source: pa.Table,
    match_indices: Sequence[pa.Array],
    column_names: list[str],
) -> Iterator[pa.RecordBatch]:
    """Yield `table` in batches, appending the columns of the `source` rows selected by each index array."""
    for offset in range(0, len(table), _ROWS_PER_BATCH):
        matches = (
            source.take(indices.slice(offset, _ROWS_PER_BATCH))
            for indices in match_indices
        )
        parts = (table.slice(offset, _ROWS_PER_BATCH), *matches)
        yield from pa.table(
            [column for part in parts for column in part.columns], column_names
        ).to_batches()


def _build_favourite_aggregates(
    value_columns: Sequence[str], num_favourites: int
) -> dict[str, str]:
    """Build per-field aggregate expressions that select the values at each of the top `num_favourites` odds ranks."""
    return {
        f"_favourite_{rank}": f"any_value(if(rank_in_odds = {rank}, {struct_of(value_columns)}, NULL), true)"
        for rank in range(1, num_favourites + 1)
    }
