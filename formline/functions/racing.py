"""Horse racing domain definitions as SQL expressions over entry columns."""

import re

from formline.functions.expressions import all_null, all_not_null
from formline.schema import ENTRY_KEY, PREVIOUS_RACE_KEY, RACE_KEY

# A full name is null if either the first or the last name is null.
TRAINER = "trainer_first_name || ' ' || trainer_last_name"
JOCKEY = "jockey_first_name || ' ' || jockey_last_name"

DISTANCE_FURLONGS = "distance / 100"
DAYS_SINCE_LAST_RACE = "bigint(datediff(race_date, last_pp_race_date))"
SEASON = "bigint(year(race_date))"
RACE_MONTH = "trunc(race_date, 'month')"

HAS_RACE_KEY = all_not_null(RACE_KEY)
HAS_ENTRY_KEY = all_not_null(ENTRY_KEY)
IS_DEBUT = all_null(PREVIOUS_RACE_KEY)

# Null-safe predicates for counting results: both are false when the finish position is null.
WON = "(official_final_position <=> 1)"
TOP3 = "coalesce(official_final_position BETWEEN 1 AND 3, false)"

# Finish position condition for each prediction target. Here "show" is the top two and "place" the top three.
_TARGET_CONDITIONS = {"win": "= 1", "show": "<= 2", "place": "<= 3"}
TARGET_TYPES = tuple(_TARGET_CONDITIONS)


def label(target_type: str, finish_position: str = "official_final_position") -> str:
    """Build the 0/1 label expression for a target type or a cutoff such as `top_5`; null if the position is null."""
    if top_n_match := re.fullmatch(r"top_([0-9]+)", target_type):
        return f"bigint({finish_position} <= {top_n_match[1]})"
    if target_type not in _TARGET_CONDITIONS:
        raise ValueError(
            f"Unknown target type {target_type!r}; choose {', '.join(TARGET_TYPES)} or top_N"
        )
    return f"bigint({finish_position} {_TARGET_CONDITIONS[target_type]})"
