"""Check that deep lags are resolved per horse and that their wide rows are compressed for the shuffle."""

import pytest

from formline.plans import lookups
from formline.plans.features import build_entry_features, prepare_history
from formline.plans.template import FeatureTemplate
from tests.support import (
    LOW_SKEW_THRESHOLD_CONF,
    assert_same_rows,
    session_settings,
    get_shuffle_keys,
)
from tests.test_placement import make_trainer_runs


def make_edge_case_runs(spark):
    """Build synthetic runs with duplicates, nulls, dangling and self-references, and skewed horse and race keys."""
    return spark.range(600, numPartitions=3).selectExpr(
        "id * 7 % 601 AS entry_id",
        "DATE '2024-01-01' + if(id < 150, 0, int(id % 11)) AS race_date",
        "'AA' AS track_code",
        "1L AS race_number",
        "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 17 > 0 THEN string(id % 31) END AS horse_name",
        "DATE '2024-01-01' + int(id % 13) AS last_pp_race_date",
        "if(id % 19 = 0, NULL, 'AA') AS last_pp_track_code",
        "1L AS last_pp_race_number",
        "nullif(id % 53, 0) AS rank_in_odds",
    )


def test_extra_lags_add_no_shuffles_and_shuffled_rows_are_compressed(
    spark, large_tables
):
    history_df = prepare_history(make_trainer_runs(spark))
    for lags in (2, 4):
        assert (
            get_shuffle_keys(build_entry_features(history_df, FeatureTemplate(lags)))
            == [{"bucket", "side", "block"}] * 2
        )


@pytest.mark.parametrize("settings", [{}, LOW_SKEW_THRESHOLD_CONF])
def test_bucketed_lookups_match_join_and_window_results(spark, settings):
    runs_df = make_edge_case_runs(spark)
    value_columns = ["entry_id", "horse_name", "race_date"]
    join_result = lookups._with_previous_starts_joined(
        runs_df, runs_df, value_columns, 3, "entry_id", None
    ).toArrow()
    window_result = lookups.with_opponents(runs_df, value_columns).toArrow()
    with session_settings(spark, settings):
        assert_same_rows(
            lookups.with_previous_starts(runs_df, runs_df, value_columns, 3).toArrow(),
            join_result,
        )
        assert_same_rows(
            lookups.with_opponents(runs_df, value_columns, wide=True).toArrow(),
            window_result,
        )


def test_previous_starts_handles_empty_input_on_either_side(spark):
    runs_df = make_edge_case_runs(spark)
    actual = lookups.with_previous_starts(
        runs_df, runs_df.limit(0), ["entry_id"], 2
    ).collect()
    assert [(row.recent_0_entry_id, row.recent_1_entry_id) for row in actual] == [
        (None, None)
    ] * 600
    assert (
        lookups.with_previous_starts(
            runs_df.limit(0), runs_df, ["entry_id"], 2
        ).collect()
        == []
    )
