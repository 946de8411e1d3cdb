"""History coverage and head-to-head reports for the runners in upcoming races."""

from pyspark.sql import DataFrame

from formline.functions.expressions import aliased_columns
from formline.functions.racing import HAS_ENTRY_KEY, HAS_RACE_KEY, IS_DEBUT
from formline.operators.joins import lookup_join, prefilter_by_keys
from formline.operators.skew import find_hot_keys
from formline.operators.windows import with_window_aggregates
from formline.plans.lookups import get_latest_entries, with_previous_starts
from formline.plans.trainers import get_trainer_starts, with_trainer_name
from formline.schema import CARD_RACE_KEY, ENTRY_KEY, PREVIOUS_START_KEY
from formline.sources.scratch import materialize

_PAST_RACE_KEY = ("met_date", "met_track", "met_number")


def history_coverage(cards_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """For each card race, count runners with a known previous start and runners whose trainer has earlier starts."""
    trainer_key = ["trainer_full_name"]
    runners_df = with_trainer_name(cards_df.filter(HAS_RACE_KEY))
    previous_starts_df = prefilter_by_keys(
        entries_df, ENTRY_KEY, runners_df.select(*PREVIOUS_START_KEY)
    )
    trainer_starts_df = prefilter_by_keys(
        get_trainer_starts(with_trainer_name(entries_df)),
        trainer_key,
        runners_df.select(*trainer_key),
    )
    enriched_df = lookup_join(
        with_previous_starts(
            runners_df, previous_starts_df, ["entry_id"], row_id="card_row_id"
        ),
        trainer_starts_df.groupBy(*trainer_key).agg(
            *aliased_columns(first_start="min(race_date)")
        ),
        trainer_key,
        spread_by=["card_row_id"],
        hot=find_hot_keys(runners_df, trainer_key),
    )
    return enriched_df.groupBy(*CARD_RACE_KEY).agg(
        *aliased_columns(
            runners="count(*)",
            unpriced="count_if(dollar_odds IS NULL)",
            debuts=f"count_if({IS_DEBUT})",
            previous_found="count(recent_0_entry_id)",
            previous_missing=f"count_if(recent_0_entry_id IS NULL AND NOT {IS_DEBUT})",
            trainers_known="count_if(first_start < race_date)",
        )
    )


def head_to_head(cards_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the head-to-head record of each pair of horses in a card race that have met before.

    The self-join uses both the card race key and the past race key, so it produces only actual
    meetings and avoids a cross join of all runners in either race.
    """
    shared_races_df = materialize(
        _find_shared_past_races(cards_df, entries_df), "card-form"
    )
    join_keys = [*CARD_RACE_KEY, *_PAST_RACE_KEY]
    join_sides = [
        shared_races_df.selectExpr(
            *join_keys, f"horse_name AS horse_{side}", f"finish AS finish_{side}"
        )
        for side in "ab"
    ]
    pairs_df = lookup_join(
        *join_sides, join_keys, "inner", spread_by=["horse_a"]
    ).filter("horse_a < horse_b")
    return pairs_df.groupBy(*CARD_RACE_KEY, "horse_a", "horse_b").agg(
        *aliased_columns(
            times_met="count(*)",
            a_ahead="count_if(finish_a < finish_b)",
            b_ahead="count_if(finish_b < finish_a)",
            last_met="max(met_date)",
        )
    )


def _find_shared_past_races(cards_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return each runner's results in past races that may have included another runner from the same card race.

    The horse with the most starts in each card race is joined only on the races the others ran in, never to its
    full history. This avoids a join explosion when a name has very many starts and appears on very many cards.
    """
    horse_key = ["horse_name"]
    runners_df = cards_df.filter(HAS_ENTRY_KEY).select(*CARD_RACE_KEY, *horse_key)
    finishes_df = (
        get_latest_entries(
            prefilter_by_keys(entries_df, horse_key, runners_df.select(*horse_key))
        )
        .filter("official_final_position IS NOT NULL")
        .select(*ENTRY_KEY, "official_final_position")
        .toDF(*_PAST_RACE_KEY, *horse_key, "finish")
    )
    finishes_df = materialize(finishes_df, "finishes")
    start_counts_df = finishes_df.groupBy(*horse_key).agg(
        *aliased_columns(starts="count(*)")
    )
    hot_horses = find_hot_keys(runners_df, horse_key)
    hot_races = find_hot_keys(runners_df, CARD_RACE_KEY)
    runners_with_history_df = lookup_join(
        runners_df.distinct(),
        start_counts_df,
        horse_key,
        "inner",
        spread_by=CARD_RACE_KEY,
        hot=hot_horses,
    )
    most_raced_agg = {"veteran": "max_by(horse_name, struct(starts, horse_name))"}
    other_runners_df = with_window_aggregates(
        runners_with_history_df,
        CARD_RACE_KEY,
        horse_key,
        totals=most_raced_agg,
        hot=hot_races,
    ).filter("horse_name != veteran")

    other_finishes_df = lookup_join(
        finishes_df, other_runners_df, horse_key, "inner", spread_by=_PAST_RACE_KEY
    ).filter("met_date < race_date")
    candidate_races_df = other_finishes_df.selectExpr(
        *CARD_RACE_KEY, *_PAST_RACE_KEY, "veteran AS horse_name"
    ).distinct()
    most_raced_finishes_df = candidate_races_df.join(
        finishes_df, [*_PAST_RACE_KEY, *horse_key]
    )
    return most_raced_finishes_df.unionByName(
        other_finishes_df.drop("starts", "veteran")
    )
