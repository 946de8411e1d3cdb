"""Check that prior-day rates are added to the history without an extra shuffle of its other columns."""

from formline.plans.enrichment import enrich_entries
from formline.plans.features import prepare_history
from tests.support import assert_same_rows
from tests.test_placement import make_trainer_runs


def test_result_columns_are_shuffled_once_with_prior_day_rate(
    spark, shuffles, large_tables
):
    history_df = prepare_history(make_trainer_runs(spark), "prior_days")
    assert sum("win_time" in columns for columns in shuffles) == 1
    assert_same_rows(
        history_df.toArrow(),
        enrich_entries(make_trainer_runs(spark), "prior_days")
        .select(*history_df.columns)
        .toArrow(),
    )


def test_result_columns_are_shuffled_once_with_running_rate(
    spark, shuffles, large_tables
):
    history_df = prepare_history(make_trainer_runs(spark))
    assert sum("win_time" in columns for columns in shuffles) == 1
    assert_same_rows(
        history_df.toArrow(),
        enrich_entries(make_trainer_runs(spark)).select(*history_df.columns).toArrow(),
    )
