"""Feature templates and column roles for model inputs."""

import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql.types import NumericType, StringType, StructType

# The standard features, listed by their source column in the history table.
RACE_FEATURES = (
    "track_code",
    "race_type",
    "distance_furlongs",
    "race_purse",
    "field_size",
    "course_surface",
    "track_conditions",
)
HORSE_FEATURES = (
    "rank_in_odds",
    "dollar_odds",
    "days_since_last_race",
    "trainer_win_pct",
)
PREVIOUS_START_FEATURES = (
    *RACE_FEATURES,
    *HORSE_FEATURES,
    "race_speed_vs_par",
    "horse_speed_vs_par",
    "horse_time_vs_winner",
    "start_position",
    *(
        f"point_of_call_{call}_{measure}"
        for call in ("1", "5", "final")
        for measure in ("position", "lengths")
    ),
    "speed_rating",
    "speed_rating_vs_field_avg",
    "speed_rating_vs_winner",
)
OPPONENT_PREVIOUS_START_FEATURES = (
    "course_surface",
    "distance_furlongs",
    "dollar_odds",
    "trainer_win_pct",
    "race_speed_vs_par",
    "horse_speed_vs_par",
    "speed_rating",
    "speed_rating_vs_field_avg",
    "speed_rating_vs_winner",
    "start_position",
    "official_final_position",
)


def flag_of(feature: str) -> str:
    """Return the name of a feature's 0/1 null flag column."""
    return f"{feature}_is_null"


def distinct(*groups: Iterable[str]) -> list[str]:
    """Concatenate the groups and deduplicate the names, preserving order."""
    return list(dict.fromkeys(name for group in groups for name in group))


@dataclass(frozen=True)
class FeatureTemplate:
    """A feature specification: five blocks of history columns, expanded over previous starts and opponents.

    The defaults give 95 features; three lags give 231.
    """

    lags: int = 1
    opponents: int = 4
    race: tuple[str, ...] = RACE_FEATURES
    horse: tuple[str, ...] = HORSE_FEATURES
    previous_start: tuple[str, ...] = PREVIOUS_START_FEATURES
    opponent: tuple[str, ...] = HORSE_FEATURES
    opponent_previous_start: tuple[str, ...] = OPPONENT_PREVIOUS_START_FEATURES

    def __post_init__(self) -> None:
        if self.lags < 0 or self.opponents < 0:
            raise ValueError("The numbers of lags and opponents cannot be negative")

    @classmethod
    def from_json(cls, path: str | Path) -> "FeatureTemplate":
        """Load a template from a JSON object that overrides any of the default counts and blocks."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )

    @property
    def blocks(self) -> dict[str, list[str]]:
        """The feature names of each block, expanded over lags and opponents."""
        return {
            "race": list(self.race),
            "horse": list(self.horse),
            "previous_start": self.per_lag(self.previous_start),
            "opponents": self.per_opponent(self.opponent),
            "opponent_previous_start": self.per_opponent(
                self.per_lag(self.opponent_previous_start)
            ),
        }

    @property
    def features(self) -> list[str]:
        """All distinct feature names, in block order."""
        return distinct(*self.blocks.values())

    @property
    def current_columns(self) -> list[str]:
        """The columns read from the runners in the current race."""
        return distinct(self.race, self.horse, self.opponent)

    @property
    def past_columns(self) -> list[str]:
        """The columns read from previous starts."""
        return distinct(self.previous_start, self.opponent_previous_start)

    def per_lag(self, names: Collection[str]) -> list[str]:
        """Return the names prefixed with `recent_<lag>_` for each previous start."""
        return [f"recent_{lag}_{name}" for lag in range(self.lags) for name in names]

    def per_opponent(self, names: Collection[str]) -> list[str]:
        """Return the names prefixed with `opp_<index>_` for each opponent."""
        return [
            f"opp_{index}_{name}"
            for index in range(1, self.opponents + 1)
            for name in names
        ]


STANDARD_TEMPLATE = FeatureTemplate()


@dataclass(frozen=True)
class ColumnRoles:
    """A table's model input columns, grouped by role. Null flags are treated as continuous."""

    continuous: list[str]
    categorical: list[str]
    target: str = "target"

    @classmethod
    def of(cls, schema: StructType, features: Collection[str]) -> "ColumnRoles":
        """Assign roles to the features and their null flags by data type, in schema order."""
        input_names = {*features, *map(flag_of, features)}
        input_fields = [field for field in schema if field.name in input_names]
        return cls(
            continuous=[
                field.name
                for field in input_fields
                if isinstance(field.dataType, NumericType)
            ],
            categorical=[
                field.name
                for field in input_fields
                if isinstance(field.dataType, StringType)
            ],
        )

    @property
    def inputs(self) -> list[str]:
        """All model inputs."""
        return [*self.continuous, *self.categorical]

    @property
    def numeric_features(self) -> list[str]:
        """The continuous inputs that are features rather than null flags."""
        return [name for name in self.continuous if flag_of(name) in self.continuous]

    @property
    def features(self) -> list[str]:
        """The model inputs, excluding null flags."""
        return [*self.numeric_features, *self.categorical]
