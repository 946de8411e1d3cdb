"""Chronological dataset splits that keep each race in a single split and prevent temporal leakage."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, get, lit, struct

from formline.functions.expressions import aliased_columns
from formline.functions.racing import HAS_RACE_KEY
from formline.operators.skew import find_hot_keys
from formline.operators.windows import with_row_number, with_window_aggregates
from formline.schema import RACE_KEY
from formline.sources.scratch import materialize

SPLITS = ("train", "validation", "eval")


def split_starts(races: int) -> list[int]:
    """Return the ordinals of the first validation and eval races, dividing a 10% holdout in half."""
    holdout_size = (races + 9) // 10
    return [races - holdout_size + 1, races - (holdout_size + 1) // 2 + 1]


def assign_race_ordinals(entries_df: DataFrame) -> DataFrame:
    """Return one row per complete race key with its chronological `race_ordinal`, `runners` count and `split`."""
    races_df = materialize(
        entries_df.filter(HAS_RACE_KEY)
        .groupBy(*RACE_KEY)
        .agg(*aliased_columns(runners="count(*)")),
        "races",
    )
    split_index = _count_true(
        [col("race_ordinal") >= start for start in split_starts(races_df.count())]
    )
    numbered_df = with_row_number(races_df, RACE_KEY, "race_ordinal")
    return numbered_df.select(
        *RACE_KEY, "race_ordinal", "runners", _split_name(split_index).alias("split")
    )


def build_split_column(entries_df: DataFrame) -> Column:
    """Build an expression that maps any complete race key to its split, based on the races in `entries_df`.

    The expression compares the key with the two split boundaries, so no join is needed.
    """
    return _split_name(_build_range_index(entries_df, split_starts))


def with_split(entries_df: DataFrame) -> DataFrame:
    """Filter to entries with a complete race key and add their `split`."""
    return entries_df.filter(HAS_RACE_KEY).withColumn(
        "split", build_split_column(entries_df)
    )


def build_fold_column(entries_df: DataFrame, num_folds: int) -> Column:
    """Like `build_split_column`, but assign races to consecutive, evenly sized folds 0 to `num_folds - 1`."""
    fold_index = _build_range_index(
        entries_df,
        lambda num_races: [
            (fold * num_races + num_folds - 1) // num_folds + 1
            for fold in range(1, num_folds)
        ],
    )
    return fold_index.cast("bigint")


def get_distinct_races(entries_df: DataFrame) -> DataFrame:
    """Return the distinct complete race keys."""
    return entries_df.filter(HAS_RACE_KEY).select(*RACE_KEY).distinct()


def _build_range_index(
    entries_df: DataFrame, get_ordinals: Callable[[int], Sequence[int]]
) -> Column:
    """Build an expression counting the boundaries from `get_ordinals(num_races)` at or before a row's race."""
    boundaries = [
        struct(*(lit(race[name]).alias(name) for name in RACE_KEY))
        for race in _find_races_by_ordinal(entries_df, get_ordinals)
    ]
    key_type = entries_df.select(*RACE_KEY).schema.toNullable()
    return _count_true(
        [struct(*RACE_KEY) >= boundary.cast(key_type) for boundary in boundaries]
    )


def _find_races_by_ordinal(
    entries_df: DataFrame, get_ordinals: Callable[[int], Sequence[int]]
) -> list[Row]:
    """Find races by ordinal, using daily race counts to locate their dates so that only those dates' races are sorted."""
    races_df = get_distinct_races(entries_df)
    daily_counts = sorted(races_df.groupBy("race_date").count().collect())
    ordinals = get_ordinals(sum(count for _, count in daily_counts))
    positions, offset = [], 0
    for day, count in daily_counts:
        positions += [
            (day, ordinal - offset)
            for ordinal in ordinals
            if offset < ordinal <= offset + count
        ]
        offset += count
    if not positions:
        return []

    candidates_df = races_df.filter(
        col("race_date").isin([day for day, _ in positions])
    )
    hot_keys = find_hot_keys(
        candidates_df, ["race_date"], at_most=max(count for _, count in daily_counts)
    )
    numbered_df = with_window_aggregates(
        candidates_df, ["race_date"], RACE_KEY[1:], running={"place": "1"}, hot=hot_keys
    )
    matches_df = numbered_df.filter(
        " OR ".join(
            f"race_date = DATE '{day}' AND place = {row_number}"
            for day, row_number in positions
        )
    )
    races_by_position = {
        (race.race_date, race.place): race for race in matches_df.collect()
    }
    return [races_by_position[position] for position in positions]


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _split_name(split_index: Column) -> Column:
    return get(lit(list(SPLITS)), split_index)
