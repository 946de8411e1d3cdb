"""Check reports against hand-computed results on small synthetic datasets with ties, nulls and duplicates."""

from datetime import date, timedelta
from typing import NamedTuple

import pytest

from formline.queries import steps
from tests.support import NOON, write_dataset

FINISH_COLUMN = "official_final_position"
TRAINER_LEE = {"trainer_first_name": "Ann", "trainer_last_name": "Lee"}
LATER = NOON + timedelta(hours=1)


def day(day_of_year: int) -> date:
    return date(2024, 1, 1) + timedelta(days=day_of_year - 1)


def run(
    day_of_year: int, horse: str | None, position: int | None = None, **overrides
) -> dict:
    """Build an entry for the given day of 2024, defaulting to race 1 at track AA."""
    return {
        "race_date": day(day_of_year),
        "track_code": "AA",
        "race_number": 1,
        "horse_name": horse,
        FINISH_COLUMN: position,
    } | overrides


def make_previous_race_fields(
    day_of_year: int, track_code: str | None = "AA", race_number: int | None = 1
) -> dict:
    return {
        "last_pp_race_date": day(day_of_year),
        "last_pp_track_code": track_code,
        "last_pp_race_number": race_number,
    }


def make_raw_entry(day_of_year: int, horse: str, card_id: int = 1, **overrides) -> dict:
    return {
        name: value and str(value)
        for name, value in run(day_of_year, horse, **overrides).items()
    } | {"card_id": card_id}


def score(
    target: int | None,
    prediction: int | None = None,
    day_of_year: int = 1,
    horse: str = "a",
    **overrides
) -> dict:
    return run(
        day_of_year, horse, target=target, target_prediction=prediction, **overrides
    )


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def make_entries_case(
    rows: list[dict], columns: str, expected: list[tuple], cards: list[dict] = ()
) -> Case:
    return Case({"race_entries": rows, "race_cards": cards}, columns, expected)


def make_scores_case(rows: list[dict], columns: str, expected: list[tuple]) -> Case:
    return Case({"scored_entries": rows}, columns, expected)


RUNS_WITH_AND_WITHOUT_ODDS = [
    run(1, "a", dollar_odds=2.0, speed_rating=80),
    run(1, "b", dollar_odds=2.0),
    run(1, "c"),
    run(9, "a", **make_previous_race_fields(1)),
    run(9, "d", track_code=None),
]


def test_sorted_queries_return_race_order_with_nulls_first(spark, tmp_path):
    entries = [
        run(2, "a"),
        run(1, "b", race_number=10),
        run(1, "c", dollar_odds=5.0),
        run(1, "d", dollar_odds=0.5),
    ]
    entries += [
        run(1, "e"),
        run(1, "f", track_code=None),
        run(1, "g", race_number=9),
        run(1, "h", dollar_odds=0.5),
    ]
    data_dir = write_dataset(tmp_path, race_entries=entries)
    assert (
        "".join(
            row.horse_name for row in steps.race_order_sort(spark, data_dir).collect()
        )
        == "fedhcgba"
    )
    expected_races = [
        (day(1), "AA", 1),
        (day(1), "AA", 9),
        (day(1), "AA", 10),
        (day(2), "AA", 1),
    ]
    assert steps.distinct_races(spark, data_dir).collect() == expected_races
