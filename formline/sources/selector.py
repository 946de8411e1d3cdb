"""XPath-style selectors for the fields to extract from a result chart."""

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import astuple, dataclass, field
from pathlib import Path
from typing import NamedTuple

from formline.schema import POINTS_OF_CALL

_NAME_PATTERN = r"[^\W\d][\w.-]*"
_STEP_PATTERN = re.compile(
    rf"""({_NAME_PATTERN})(?:\[@({_NAME_PATTERN})=(['"])(.*?)\3\])?(?:/(?=.)|\Z)"""
)
_ATTRIBUTE_PATTERN = re.compile(rf"@({_NAME_PATTERN})")


@dataclass(frozen=True)
class PathStep:
    """Matches direct children by tag. If `attribute` is set, it must also equal `value`."""

    tag: str
    attribute: str | None = None
    value: str | None = None


@dataclass(frozen=True)
class FieldPath:
    """A relative path to the text of an XML element or to one of its attributes."""

    steps: tuple[PathStep, ...]
    attribute: str | None = None

    @classmethod
    def of(cls, path: str) -> "FieldPath":
        """Read a path such as `SEX/CODE`, `WAGERS/WAGER[@KIND='EXACTA']/PAYOFF` or `@NUMBER`."""
        steps, remaining = [], path
        while step_match := _STEP_PATTERN.match(remaining):
            steps.append(PathStep(step_match[1], step_match[2], step_match[4]))
            remaining = remaining[step_match.end() :]
        if attribute_match := _ATTRIBUTE_PATTERN.fullmatch(remaining):
            return cls(tuple(steps), attribute_match[1])
        if remaining or not steps:
            raise ValueError(f"Unsupported chart path {path!r}")
        return cls(tuple(steps))


class SelectorPaths(NamedTuple):
    """Parsed paths keyed by output column, at the chart, race and entry levels."""

    chart: dict[str, FieldPath]
    race: dict[str, FieldPath]
    entry: dict[str, FieldPath]


@dataclass(frozen=True)
class Selector:
    """Maps output column names to paths relative to the root, its TRACK, each RACE and each ENTRY."""

    root: Mapping[str, str] = field(default_factory=dict)
    track: Mapping[str, str] = field(default_factory=dict)
    race: Mapping[str, str] = field(default_factory=dict)
    entry: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        duplicates = sorted(
            {name for name in self.columns if self.columns.count(name) > 1}
        )
        if duplicates:
            raise ValueError(
                f"Columns selected at more than one level: {', '.join(duplicates)}"
            )

    @classmethod
    def from_json(cls, path: str | Path) -> "Selector":
        """Load a selector from a JSON file with the optional keys `root`, `track`, `race` and `entry`."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    @property
    def columns(self) -> list[str]:
        """All output column names, outermost level first."""
        return [*self.root, *self.track, *self.race, *self.entry]

    def only(self, columns: Collection[str]) -> "Selector":
        """Return a selector pruned to the given columns. The parser skips elements that no path references."""
        levels = (self.root, self.track, self.race, self.entry)
        return Selector(
            *(
                {name: path for name, path in level.items() if name in columns}
                for level in levels
            )
        )

    def edited(self, overrides: "Selector") -> "Selector":
        """Return a copy merged with `overrides`, adding new columns and replacing the paths of existing ones."""
        base = self.only(set(self.columns) - set(overrides.columns))
        return Selector(
            *(
                {**existing, **new}
                for existing, new in zip(astuple(base), astuple(overrides), strict=True)
            )
        )

    def paths(self) -> SelectorPaths:
        """Parse all paths, making the track paths relative to the root."""
        chart_paths = {
            **self.root,
            **{name: f"TRACK/{path}" for name, path in self.track.items()},
        }
        levels = (chart_paths, self.race, self.entry)
        return SelectorPaths(
            *(
                {name: FieldPath.of(path) for name, path in level.items()}
                for level in levels
            )
        )


# Maps the standard entry columns to their paths in the chart XML.
STANDARD_SELECTOR = Selector(
    root={"race_date": "@RACE_DATE"},
    track={"track_code": "CODE", "track_name": "NAME"},
    race={
        "race_number": "@NUMBER",
        "race_type": "TYPE",
        "race_purse": "PURSE",
        "distance": "DISTANCE",
        "distance_unit": "DIST_UNIT",
        "course_id": "COURSE_ID",
        "course_desc": "COURSE_DESC",
        "course_surface": "SURFACE",
        "class_rating": "CLASS_RATING",
        "track_conditions": "TRK_COND",
        "weather": "WEATHER",
        "start_desc": "STRT_DESC",
        "runup_distance": "RUNUPDIST",
        "rail_distance": "RAILDIST",
        "sealed": "SEALED",
        **{f"fraction_{number}": f"FRACTION_{number}" for number in range(1, 6)},
        "win_time": "WIN_TIME",
        "pace_call_1": "PACE_CALL1",
        "pace_call_2": "PACE_CALL2",
        "pace_call_final": "PACE_FINAL",
        "par_time": "PAR_TIME",
        "footnotes": "FOOTNOTES",
    },
    entry={
        "horse_name": "NAME",
        "jockey_first_name": "JOCKEY/FIRST_NAME",
        "jockey_last_name": "JOCKEY/LAST_NAME",
        "jockey_weight": "WEIGHT",
        "horse_age": "AGE",
        "sex_code": "SEX/CODE",
        "sex_desc": "SEX/DESCRIPTION",
        "last_pp_track_code": "LAST_PP/TRACK/CODE",
        "last_pp_track_name": "LAST_PP/TRACK/NAME",
        "last_pp_race_date": "LAST_PP/RACE_DATE",
        "last_pp_race_number": "LAST_PP/RACE_NUMBER",
        "last_pp_race_finish": "LAST_PP/OFL_FINISH",
        "meds": "MEDS",
        "equip": "EQUIP",
        "dollar_odds": "DOLLAR_ODDS",
        "program_number": "PROGRAM_NUM",
        "post_position": "POST_POS",
        "start_position": "START_POSITION",
        **{
            f"point_of_call_{call}_{measure}": f"POINT_OF_CALL[@WHICH='{call.upper()}']/{measure.upper()}"
            for call in POINTS_OF_CALL
            for measure in ("position", "lengths")
        },
        "official_final_position": "OFFICIAL_FIN",
        "speed_rating": "SPEED_RATING",
        "jockey_type": "JOCKEY/TYPE",
        "trainer_first_name": "TRAINER/FIRST_NAME",
        "trainer_last_name": "TRAINER/LAST_NAME",
        "trainer_type": "TRAINER/TYPE",
        "owner_full_name": "OWNER",
        "comment": "COMMENT",
    },
)
