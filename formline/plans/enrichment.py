"""Enrich entries with race-level features and trainer statistics."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from formline.functions.expressions import with_expressions
from formline.functions.racing import (
    DAYS_SINCE_LAST_RACE,
    DISTANCE_FURLONGS,
    HAS_RACE_KEY,
    TRAINER,
)
from formline.operators.joins import equi_join, lookup_join
from formline.operators.skew import HotKeys, find_hot_key_sets, find_hot_keys
from formline.operators.windows import with_window_aggregates
from formline.plans.trainers import (
    PRIOR_RECORD_COLUMNS,
    RUNNING_RECORD_COLUMNS,
    TRAINER_DAY_KEY,
    with_prior_rate,
    with_running_record,
    with_trainer_name,
)
from formline.schema import ENTRY_KEY, PREVIOUS_RACE_KEY, RACE_KEY

TrainerRate = Literal["running", "prior_days"]

SECONDS_PER_LENGTH = 0.2

PRE_RACE_FEATURES = (
    "distance_furlongs",
    "field_size",
    "rank_in_odds",
    "days_since_last_race",
    "trainer_full_name",
)
TIME_MEASURES = (
    "race_speed_vs_par",
    "horse_finish_time",
    "horse_speed_vs_par",
    "horse_time_vs_winner",
)
RATING_MEASURES = (
    "field_avg_speed_rating",
    "speed_rating_vs_field_avg",
    "speed_rating_winner",
    "speed_rating_vs_winner",
)
RACE_FEATURES = (*PRE_RACE_FEATURES, *TIME_MEASURES, *RATING_MEASURES)

# Input columns required to compute the derived columns.
SOURCE_COLUMNS = (
    "entry_id",
    *ENTRY_KEY,
    *PREVIOUS_RACE_KEY,
    "trainer_first_name",
    "trainer_last_name",
    "distance",
    "dollar_odds",
    "official_final_position",
    "speed_rating",
    "win_time",
    "par_time",
    "point_of_call_final_lengths",
)

_FINISH_SORT_KEY = "if(official_final_position IS NULL, NULL, struct(official_final_position, dollar_odds, entry_id))"


def enrich_entries(
    entries: DataFrame,
    trainer_rate: TrainerRate = "running",
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Add the race features and a trainer rate, either running or computed from prior days only.

    With hot keys, rows are materialized between windows. Pass `wanted` to prune unneeded columns first.
    """
    if wanted is not None:
        entries = entries.selectExpr(
            *(name for name in entries.columns if name in (*SOURCE_COLUMNS, *wanted))
        )
    rate_strategies = {
        "running": (with_running_record, TRAINER_DAY_KEY[:1]),
        "prior_days": (with_prior_rate, TRAINER_DAY_KEY),
    }
    if trainer_rate not in rate_strategies:
        raise ValueError(
            f"Unknown trainer rate {trainer_rate!r}; choose one of {', '.join(rate_strategies)}"
        )
    (with_rate, trainer_key), runners = rate_strategies[
        trainer_rate
    ], with_trainer_name(entries)
    hot_trainers, hot_races = find_hot_key_sets(runners, [trainer_key, RACE_KEY])
    # Apply the race window last so that downstream operations keyed by race can reuse its shuffle.
    return with_race_features(with_rate(runners, hot=hot_trainers), hot_races)


def enrich_complete_races(
    entries: DataFrame, trainer_rate: TrainerRate, wanted: Sequence[str]
) -> DataFrame:
    """Return the rows of `enrich_entries` that have a complete race key. Run under `COPARTITIONED_JOIN_CONF`.

    A prior-days rate is the same for all of a trainer's runners in a race, so it is computed on the
    keys alone and joined back by race. The other columns are then shuffled once instead of twice.
    A running rate is handled the same way, but joined back by entry.
    """
    if trainer_rate == "running":
        return _with_joined_running_record(entries, wanted).filter(HAS_RACE_KEY)
    if trainer_rate != "prior_days":
        return enrich_entries(entries, trainer_rate, wanted).filter(HAS_RACE_KEY)
    input_columns = (
        name
        for name in entries.columns
        if name in (*SOURCE_COLUMNS, *wanted) and name not in PRIOR_RECORD_COLUMNS
    )
    runners = with_trainer_name(entries.select(*input_columns)).filter(HAS_RACE_KEY)
    race_trainer_key = (*RACE_KEY, "trainer_full_name")
    hot_trainers, hot_races = find_hot_key_sets(runners, [TRAINER_DAY_KEY, RACE_KEY])
    record_columns = [name for name in PRIOR_RECORD_COLUMNS if name in wanted]
    rates = with_prior_rate(
        runners.filter("trainer_full_name IS NOT NULL"), hot=hot_trainers
    ).select(*race_trainer_key, *record_columns)
    race_features = with_race_features(runners, hot_races)
    if hot_races:
        joined = lookup_join(
            race_features,
            rates.distinct(),
            race_trainer_key,
            hot=find_hot_keys(runners, race_trainer_key),
        )
    else:
        joined = equi_join(
            race_features,
            rates.distinct().repartition(*RACE_KEY).hint("shuffle_hash"),
            race_trainer_key,
            "left",
        )
    return with_expressions(
        joined, **{name: f"coalesce({name}, 0)" for name in record_columns}
    )


def _with_joined_running_record(entries: DataFrame, wanted: Sequence[str]) -> DataFrame:
    input_columns = (
        name
        for name in entries.columns
        if name in (*SOURCE_COLUMNS, *wanted) and name not in RUNNING_RECORD_COLUMNS
    )
    runners = with_trainer_name(entries.select(*input_columns))
    hot_trainers, hot_races = find_hot_key_sets(
        runners, [TRAINER_DAY_KEY[:1], RACE_KEY]
    )
    runners_with_record = with_running_record(runners, hot_trainers)
    if hot_races:
        return with_race_features(runners_with_record, hot_races)
    join_key = (*RACE_KEY, "entry_id")
    trainer_records = (
        runners_with_record.select(*join_key, *RUNNING_RECORD_COLUMNS)
        .repartition(*RACE_KEY)
        .hint("shuffle_hash")
    )
    return equi_join(
        with_race_features(runners, hot_races), trainer_records, join_key, "left"
    )


def with_pre_race_features(
    runners: DataFrame,
    field: Sequence[str] = RACE_KEY,
    row_id: str = "entry_id",
    *,
    field_totals: Mapping[str, str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the features available before the race. Runners without odds count towards field size but have a null rank.

    Args:
        runners: Entries or card rows.
        field: Key columns that identify a field (the runners in one race).
        row_id: Tie-breaker column for equal odds, in ascending order.
        field_totals: Additional per-field aggregates to compute in the same shuffle.
        hot: Precomputed hot field keys, if available.
    """
    ranked = with_window_aggregates(
        runners,
        field,
        ("dollar_odds", row_id),
        running={"rank_in_odds": "int(dollar_odds IS NOT NULL)"},
        totals={"field_size": "count(*)", **(field_totals or {})},
        hot=hot,
    )
    return with_expressions(
        ranked,
        rank_in_odds="if(dollar_odds IS NULL, NULL, rank_in_odds)",
        distance_furlongs=DISTANCE_FURLONGS,
        days_since_last_race=DAYS_SINCE_LAST_RACE,
        trainer_full_name=TRAINER,
    )


def with_race_features(
    entries: DataFrame, hot: HotKeys | None = None, field: Sequence[str] = RACE_KEY
) -> DataFrame:
    """Add the pre-race features and compare each runner with par, the winner and the rest of its field.

    Unrated runners count in the denominator of the field average. In a dead heat, the runner with lower odds is the winner.
    """
    field_totals = {
        "_rating_sum": "sum(double(speed_rating))",
        "speed_rating_winner": f"min_by(speed_rating, {_FINISH_SORT_KEY})",
    }
    opponent_avg_expr = "try_divide(_rating_sum - speed_rating, field_size - 1)"
    return with_expressions(
        with_time_measures(
            with_pre_race_features(entries, field, field_totals=field_totals, hot=hot)
        ),
        field_avg_speed_rating=opponent_avg_expr,
        speed_rating_vs_field_avg=f"speed_rating - {opponent_avg_expr}",
        speed_rating_vs_winner="try_subtract(speed_rating, speed_rating_winner)",
    ).drop("_rating_sum")


def with_time_measures(
    entries: DataFrame,
    seconds_per_length: float = SECONDS_PER_LENGTH,
    guard_zero_par: bool = False,
) -> DataFrame:
    """Estimate each runner's time from its beaten lengths, and compare times with par and with the winner.

    Charts encode a missing par as 0. In that case `race_speed_vs_par` is null, but `horse_speed_vs_par`
    equals the full finish time unless `guard_zero_par` is set.
    """
    nullable_par_expr = "if(par_time = 0, NULL, par_time)"
    finish_time_expr = (
        f"(point_of_call_final_lengths * {seconds_per_length}D + win_time)"
    )
    return with_expressions(
        entries,
        race_speed_vs_par=f"win_time - {nullable_par_expr}",
        horse_finish_time=finish_time_expr,
        horse_speed_vs_par=f"{finish_time_expr} - {nullable_par_expr if guard_zero_par else 'par_time'}",
        horse_time_vs_winner=f"{finish_time_expr} - win_time",
    )
