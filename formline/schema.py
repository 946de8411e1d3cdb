"""Keys, column names and types of the racing tables."""

from collections.abc import Mapping

MEETING_KEY = ("race_date", "track_code")
RACE_KEY = (*MEETING_KEY, "race_number")
ENTRY_KEY = (*RACE_KEY, "horse_name")

# Foreign key from an entry to the horse's previous start. Its columns match ENTRY_KEY by position.
PREVIOUS_RACE_KEY = ("last_pp_race_date", "last_pp_track_code", "last_pp_race_number")
PREVIOUS_START_KEY = (*PREVIOUS_RACE_KEY, "horse_name")

# Groups the runners of one race on one submitted card.
CARD_RACE_KEY = ("card_id", *RACE_KEY)

# Locates an entry within its source chart.
CHART_LOCATOR = ("file_path", "race_seq", "entry_seq")

# Fill value for missing model inputs. In `last_pp_race_number`, it marks a previous start abroad.
NULL_SENTINEL = -999

POINTS_OF_CALL = ("1", "2", "3", "4", "5", "final")

# The 68 columns of an entry (one horse in one race) and their SQL types, in chart order.
ENTRY_TYPES = {
    "race_date": "date",
    "track_code": "string",
    "track_name": "string",
    "race_number": "bigint",
    "race_type": "string",
    "race_purse": "bigint",
    "distance": "bigint",
    "distance_unit": "string",
    "course_id": "string",
    "course_desc": "string",
    "course_surface": "string",
    "class_rating": "bigint",
    "track_conditions": "string",
    "weather": "string",
    "start_desc": "string",
    "runup_distance": "bigint",
    "rail_distance": "bigint",
    "sealed": "string",
    **{f"fraction_{number}": "double" for number in range(1, 6)},
    "win_time": "double",
    "pace_call_1": "bigint",
    "pace_call_2": "bigint",
    "pace_call_final": "bigint",
    "par_time": "double",
    "footnotes": "string",
    "horse_name": "string",
    "jockey_first_name": "string",
    "jockey_last_name": "string",
    "jockey_weight": "bigint",
    "horse_age": "bigint",
    "sex_code": "string",
    "sex_desc": "string",
    "last_pp_track_code": "string",
    "last_pp_track_name": "string",
    "last_pp_race_date": "date",
    "last_pp_race_number": "bigint",
    "last_pp_race_finish": "bigint",
    "meds": "string",
    "equip": "string",
    "dollar_odds": "double",
    "program_number": "string",
    "post_position": "bigint",
    "start_position": "bigint",
    **{
        f"point_of_call_{call}_{measure}": sql_type
        for call in POINTS_OF_CALL
        for measure, sql_type in (("position", "bigint"), ("lengths", "double"))
    },
    "official_final_position": "bigint",
    "speed_rating": "bigint",
    "jockey_type": "string",
    "trainer_first_name": "string",
    "trainer_last_name": "string",
    "trainer_type": "string",
    "owner_full_name": "string",
    "comment": "string",
    "jockey_full_name": "string",
}

# Columns in which charts use a single space for a missing value.
BLANK_COLUMNS = ("pace_call_1", "pace_call_2", "trainer_first_name", "owner_full_name")

# The pre-race columns that a card provides for each runner.
CARD_COLUMNS = (
    *RACE_KEY,
    "race_type",
    "distance",
    "distance_unit",
    "race_purse",
    "course_surface",
    "track_conditions",
    "program_number",
    "horse_name",
    "trainer_first_name",
    "trainer_last_name",
    "dollar_odds",
    *PREVIOUS_RACE_KEY,
)
CARD_TYPES = {name: ENTRY_TYPES[name] for name in CARD_COLUMNS}

# Columns that identify a row of a submitted card.
CARD_ID_TYPES = {
    "card_row_id": "bigint",
    "card_id": "bigint",
    "received_at": "timestamp",
}

# Schemas of the tables in a dataset folder. Each table is one Parquet file or folder.
TABLE_TYPES = {
    "race_entries": {
        "entry_id": "bigint",
        "loaded_at": "timestamp",
        "entry_seq": "bigint",
        **ENTRY_TYPES,
    },
    "chart_files": {
        "file_path": "string",
        "modified_at": "timestamp",
        "content": "string",
    },
    "snapshot_rows": {"row_id": "bigint", **dict.fromkeys(ENTRY_TYPES, "string")},
    "race_cards": {**CARD_ID_TYPES, **dict.fromkeys(CARD_COLUMNS, "string")},
    "scored_entries": {
        "model_name": "string",
        "target_type": "string",
        "scored_at": "timestamp",
        **{
            name: ENTRY_TYPES[name]
            for name in (*RACE_KEY, "program_number", "horse_name", "dollar_odds")
        },
        "target": "bigint",
        "target_prediction": "bigint",
        "probability": "double",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())
