"""Check features against hand-computed values for a small history, and the invariants that training relies on."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from formline.functions.racing import label
from formline.plans.enrichment import enrich_entries, with_time_measures
from formline.plans.features import (
    TrainingTable,
    build_card_features,
    build_training_table,
    build_entry_features,
    fill_missing,
    prepare_history,
)
from formline.plans.splits import build_fold_column, split_starts, with_split
from formline.plans.template import STANDARD_TEMPLATE, FeatureTemplate
from formline.queries.features import top_opponents
from formline.schema import CARD_COLUMNS, PREVIOUS_RACE_KEY, RACE_KEY
from formline.sources.tables import read_entries
from tests.support import assert_same_rows, make_dataframe, get_physical_plan

FIRST = (date(2025, 1, 1), "AA", 1)
SECOND = (date(2025, 1, 15), "AA", 2)
THIRD = (date(2025, 1, 20), "BB", 1)
DEBUT = (None, None, None)
ABROAD = (date(2024, 12, 1), "ZZ", -999)
COLUMNS = (
    *RACE_KEY,
    "horse_name",
    "trainer_first_name",
    "trainer_last_name",
    "dollar_odds",
    "official_final_position",
    "point_of_call_final_lengths",
    "speed_rating",
    "win_time",
    "par_time",
    *PREVIOUS_RACE_KEY,
)
RUNS = [
    (*FIRST, "Alder", "Ann", "Lee", 2.0, 2, 1.0, 88, 70.0, 71.0, *DEBUT),
    (*FIRST, "Birch", "Bo", "Kim", 3.0, 1, 0.0, 90, 70.0, 71.0, *DEBUT),
    (*FIRST, "Cedar", "Cy", "Roe", 3.0, 3, 2.5, 85, 70.0, 71.0, *DEBUT),
    (*FIRST, "Dogwood", "Ann", "Lee", 8.0, 4, 5.0, 80, 70.0, 71.0, *DEBUT),
    (*FIRST, "Elm", None, "Stable", 12.0, 5, 7.5, None, 70.0, 71.0, *DEBUT),
    (*FIRST, "Fir", "Di", "Fox", 20.0, 6, 10.0, 70, 70.0, 71.0, *DEBUT),
    (*SECOND, "Birch", "Bo", "Kim", 1.5, 4, 5.0, 78, 72.0, 0.0, *FIRST),
    (*SECOND, "Alder", "Ann", "Lee", 2.5, 1, 0.0, 93, 72.0, 0.0, *FIRST),
    (*SECOND, "Cedar", "Cy", "Roe", 4.0, 2, 1.0, 90, 72.0, 0.0, *FIRST),
    (*SECOND, "Gum", None, "Farm", 9.0, 3, 2.5, 84, 72.0, 0.0, *ABROAD),
    (*THIRD, "Fir", "Di", "Fox", 0.5, 1, 0.0, 75, 73.0, 71.0, *FIRST),
]
EXPECTED_FEATURES = {
    "rank_in_odds": [1, 2, 3, 4, 5, 6, 1, 2, 3, 4, 1],
    "days_since_last_race": [None] * 6 + [14, 14, 14, 45, 19],
    "trainer_wins": [0, 0, 0, 0, 0, 0, 0, 1, 1, 0, 0],
    "trainer_entries": [0, 0, 0, 1, 0, 0, 1, 2, 1, 1, 1],
    "trainer_win_pct": [0, 0, 0, 0, 0, 0, 0, 0.5, 1, 0, 0],
    "race_speed_vs_par": [-1] * 6 + [None] * 4 + [2],
    "horse_speed_vs_par": [-0.8, -1, -0.5, 0, 0.5, 1, 73, 72, 72.2, 72.5, 2],
    "field_avg_speed_rating": [65, 64.6, 65.6, 66.6, None, 68.6, 89, 84, 85, 87, None],
    "speed_rating_vs_winner": [-2, 0, -5, -10, None, -20, -15, 0, -3, -9, 0],
}


@pytest.fixture(scope="module")
def entries(spark):
    return make_dataframe(
        spark, "race_entries", [dict(zip(COLUMNS, run, strict=True)) for run in RUNS]
    )


@pytest.fixture(scope="module")
def history(entries):
    return prepare_history(entries, "prior_days")


@pytest.fixture(scope="module")
def table(history, tmp_path_factory) -> TrainingTable:
    return build_training_table(history, "show").save(
        str(tmp_path_factory.mktemp("table"))
    )


@pytest.fixture(scope="module")
def rows(table):
    return table.rows.orderBy("entry_id").collect()


@pytest.fixture(scope="module")
def cards(entries):
    return entries.selectExpr("entry_id AS card_row_id", "1L AS card_id", *CARD_COLUMNS)


def test_derived_columns(entries):
    enriched_rows = enrich_entries(entries).orderBy("entry_id").collect()
    for name, expected in EXPECTED_FEATURES.items():
        assert [row[name] for row in enriched_rows] == pytest.approx(expected), name


def test_guard_zero_par_sets_horse_speed_vs_par_to_null(entries):
    guarded_df = with_time_measures(entries, guard_zero_par=True)
    assert guarded_df.filter("horse_speed_vs_par IS NULL").count() == 4


def test_prior_day_rates_exclude_current_day_and_do_not_pool_unnamed_trainers(rows):
    assert [row.trainer_win_pct for row in rows] == [0, 0, 0, 0, 0, 0, 1, 0.5, 1, 0, 0]


def test_opponents_are_top_favourites_excluding_the_runner(rows):
    def get_opponent_values(row, feature):
        return [row[f"opp_{slot}_{feature}"] for slot in range(1, 5)]

    assert get_opponent_values(rows[2], "rank_in_odds") == [1, 2, 4, 5]
    assert get_opponent_values(rows[5], "rank_in_odds") == [1, 2, 3, 4]
    assert get_opponent_values(rows[7], "recent_0_speed_rating") == [90, 85, -999, -999]
    assert get_opponent_values(rows[10], "dollar_odds_is_null") == [1, 1, 1, 1]


def test_previous_start_is_joined_or_flagged_null_and_filled(rows):
    assert (rows[7].recent_0_speed_rating, rows[7].recent_0_speed_rating_is_null) == (
        88,
        0,
    )
    assert (rows[9].recent_0_speed_rating, rows[9].recent_0_speed_rating_is_null) == (
        -999,
        1,
    )
    assert rows[9].recent_0_track_code is None


def test_label_supports_top_n_targets(entries):
    assert entries.filter(f"{label('top_5')} = 0").select("horse_name").collect() == [
        ("Fir",)
    ]


def test_labels_and_roles_are_saved_with_the_table(table, rows):
    assert [row.target for row in rows] == [1, 1, 0, 0, 0, 0, 0, 1, 1, 0, 1]
    assert (
        len(table.roles.continuous),
        len(table.roles.categorical),
        table.roles.target,
    ) == (178, 12, "target")


def test_card_features_match_training_features_for_past_races(cards, history, table):
    serving_df = build_card_features(cards, history).selectExpr(
        "card_row_id AS entry_id", *table.roles.inputs
    )
    assert_same_rows(
        serving_df.toArrow(),
        table.rows.selectExpr("entry_id", *table.roles.inputs).toArrow(),
    )


def test_card_features_use_same_lag_depth_as_training(spark, small_dir):
    template = FeatureTemplate(lags=3, opponents=0)
    entries_df = read_entries(spark, small_dir)
    history_df = prepare_history(entries_df, "prior_days", template)
    max_lag_column = "recent_2_track_code"
    cards_df = entries_df.filter("entry_id % 50 = 0").selectExpr(
        "entry_id AS card_row_id", "1L AS card_id", *CARD_COLUMNS
    )
    serving_values = dict(
        build_card_features(cards_df, history_df, template)
        .select("card_row_id", max_lag_column)
        .collect()
    )
    training_values = dict(
        build_entry_features(history_df, template)
        .select("entry_id", max_lag_column)
        .collect()
    )
    assert (
        any(serving_values.values())
        and serving_values.items() <= training_values.items()
    )


def test_prefilled_history_loses_null_flag_when_previous_start_was_debut(
    cards, history
):
    serving_df = build_card_features(
        cards, fill_missing(history, STANDARD_TEMPLATE.features)
    ).filter("card_row_id = 8")
    assert serving_df.select(
        "recent_0_days_since_last_race", "recent_0_days_since_last_race_is_null"
    ).first() == (-999, 0)


def test_race_results_do_not_leak_into_same_race_features(entries, history):
    is_second_race = col("race_number") == 2
    result_columns = (
        "official_final_position",
        "speed_rating",
        "point_of_call_final_lengths",
        "win_time",
    )
    perturbed_df = entries.withColumns(
        {
            name: when(is_second_race, 5 - col(name)).otherwise(col(name))
            for name in result_columns
        }
    )
    before, after = (
        build_entry_features(history_df)
        .filter(is_second_race)
        .drop("official_final_position")
        .toArrow()
        for history_df in (history, prepare_history(perturbed_df, "prior_days"))
    )
    assert_same_rows(after, before)


def test_features_use_one_join_regardless_of_opponent_count(history):
    assert (
        get_physical_plan(
            build_entry_features(history, FeatureTemplate(opponents=7))
        ).count("Join")
        == 1
    )


def test_windows_over_skewed_races_and_trainers_avoid_extra_scans(
    spark, awkward_dir, eager_splitting
):
    plan = get_physical_plan(top_opponents(spark, awkward_dir))
    assert "_piece" in plan and plan.count("FileScan") <= 2


@pytest.mark.parametrize(
    ("lags", "opponents", "count"), [(1, 4, 95), (3, 4, 231), (0, 2, 19), (1, 0, 35)]
)
def test_template_expands_over_lags_and_opponents(history, lags, opponents, count):
    template = FeatureTemplate(lags, opponents)
    assert len(template.features) == count
    assert set(template.features) <= set(
        build_entry_features(history, template).columns
    )


def test_rejects_unknown_features_and_targets(entries, tmp_path):
    path = tmp_path / "template.json"
    path.write_text(json.dumps({"previous_start": ["class_rating", "shoe_size"]}))
    with pytest.raises(ValueError, match="not computed: shoe_size$"):
        prepare_history(entries, template=FeatureTemplate.from_json(path))
    with pytest.raises(ValueError, match="Unknown target type"):
        label("each way")


@pytest.mark.parametrize(
    ("races", "sizes"),
    [(1, (0, 0, 1)), (11, (9, 1, 1)), (25, (22, 1, 2)), (100, (90, 5, 5))],
)
def test_split_sizes(races, sizes):
    validation_start, eval_start = split_starts(races)
    assert (
        validation_start - 1,
        eval_start - validation_start,
        races - eval_start + 1,
    ) == sizes


def test_split_and_fold_boundaries_can_fall_within_a_day(spark):
    races = [
        {
            "race_date": date(2025, 1, 1 + race_number // 20),
            "track_code": "A'A",
            "race_number": race_number,
        }
        for race_number in range(25)
    ]
    entries_df = make_dataframe(
        spark, "race_entries", [*races, {"track_code": "no date", "race_number": 1}]
    )
    rows = (
        with_split(entries_df)
        .withColumn("fold", build_fold_column(entries_df, 4))
        .orderBy("entry_id")
        .collect()
    )
    assert [row.split for row in rows] == ["train"] * 22 + ["validation"] + ["eval"] * 2
    assert [row.fold for row in rows] == [
        race_number * 4 // 25 for race_number in range(25)
    ]
