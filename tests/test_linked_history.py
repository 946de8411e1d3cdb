"""Tests for writing the history table with repaired pointers."""

from formline.plans.pointers import repair_pointers, store_linked_history
from tests.support import assert_same_rows
from tests.test_placement import make_trainer_runs


def test_full_entry_rows_are_shuffled_once_by_race(
    spark, tmp_path, shuffles, large_tables
):
    linked_df = store_linked_history(make_trainer_runs(spark), str(tmp_path))
    assert ["_slot" in columns for columns in shuffles if "footnotes" in columns] == [
        True
    ]
    assert_same_rows(
        linked_df.toArrow(), repair_pointers(make_trainer_runs(spark)).toArrow()
    )
