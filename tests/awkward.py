"""Inject edge cases into a sample dataset. All injected defects are synthetic."""

import random
from datetime import date, timedelta
from pathlib import Path

from formline.schema import (
    CARD_COLUMNS,
    ENTRY_KEY,
    ENTRY_TYPES,
    PREVIOUS_START_KEY,
    RACE_KEY,
)
from tests.support import read_rows, write_dataset

_TRAINER_COLUMNS = ("trainer_first_name", "trainer_last_name")
_SCORE_COLUMNS = (
    *ENTRY_KEY,
    "dollar_odds",
    "target",
    "target_prediction",
    "probability",
)


def write_edge_case_dataset(source_dir: str, output_dir: Path) -> str:
    """Copy a dataset, adding nulls, duplicates and hot keys (race, trainer, horse, previous start, card and model)."""
    rng = random.Random(7)
    entries = _with_hot_entries(read_rows(source_dir, "race_entries"), rng)
    cards = read_rows(source_dir, "race_cards")
    cards += _make_cards(
        entries, rng, first_id=max(card["card_row_id"] for card in cards) + 1
    )
    scores = read_rows(source_dir, "scored_entries")
    scores += [
        {**row, "model_name": "busy"} for row in rng.choices(scores, k=len(scores) // 2)
    ]
    return write_dataset(
        output_dir,
        race_entries=_with_nulls(entries, list(ENTRY_TYPES), rng),
        race_cards=_with_nulls(cards, CARD_COLUMNS, rng),
        snapshot_rows=_with_nulls(
            read_rows(source_dir, "snapshot_rows"), list(ENTRY_TYPES), rng
        ),
        scored_entries=_with_nulls(scores, _SCORE_COLUMNS, rng),
        chart_files=_with_bad_downloads(
            read_rows(source_dir, "chart_files"), revised=entries[0]
        ),
    )


def _with_hot_entries(entries: list[dict], rng: random.Random) -> list[dict]:
    entry_keys = {_get_values(row, ENTRY_KEY) for row in entries}
    linked_entries = [
        row
        for row in entries
        if _get_values(row, PREVIOUS_START_KEY) in entry_keys
        and all(_get_values(row, (*RACE_KEY, *_TRAINER_COLUMNS)))
    ]
    hot_entry = linked_entries[len(linked_entries) // 2]
    hot_trainer_entry = linked_entries[0]
    extra_rows = [
        {
            **hot_entry,
            "speed_rating": rng.randint(60, 63),
            "dollar_odds": rng.choice([None, 2.5, 2.5, 4.0]),
        }
        for _ in range(len(entries) // 2)
    ]
    extra_rows += [
        {
            **row,
            "horse_name": "Unknown",
            **{name: hot_trainer_entry[name] for name in _TRAINER_COLUMNS},
        }
        for row in rng.sample(entries, len(entries) // 3)
    ]
    extra_rows += [
        {
            **hot_trainer_entry,
            "race_date": date(2024, 5, 30),
            "race_number": race_number,
        }
        for race_number in range(1, 8)
    ]
    max_id = max(row["entry_id"] for row in entries)
    delays = [timedelta(0), timedelta(days=3), timedelta(days=900)]
    return entries + [
        {
            **row,
            "entry_id": max_id + offset,
            "loaded_at": row["loaded_at"] + rng.choice(delays),
        }
        for offset, row in enumerate(extra_rows, start=1)
    ]


def _make_cards(entries: list[dict], rng: random.Random, first_id: int) -> list[dict]:
    """Build two race cards from historical entries, with a separate `received_at` for each row."""
    return [
        {
            "card_row_id": first_id + offset,
            "card_id": rng.choice([9001, 9001, 9002]),
            "received_at": row["loaded_at"]
            - timedelta(days=rng.choice([-1, 0, 5, 14, 15])),
            **{
                name: None if row[name] is None else str(row[name])
                for name in CARD_COLUMNS
            },
        }
        for offset, row in enumerate(rng.sample(entries, 400))
    ]


def _with_bad_downloads(files: list[dict], revised: dict) -> list[dict]:
    chart = max(
        (row for row in files if row["file_path"].endswith(".xml")),
        key=lambda row: len(row["content"]),
    )
    text = chart["content"]
    variants = {
        "again/copy (1)+50%.xml": text,
        "again/revised.xml": text.replace("<WEIGHT>12", "<WEIGHT>11"),
        "again/old meeting.xml": f"<C RACE_DATE='{revised['race_date']}'><TRACK><CODE>{revised['track_code']}</CODE>"
        "</TRACK><RACE NUMBER='1'><ENTRY><NAME>Sole Survivor</NAME></ENTRY></RACE></C>",
        "_hidden/unfit.xml": text.replace("<AGE>", "<AGE>about ", 3),
        "bad/twice.xml": text + text,
        "bad/cut.xml": text[: len(text) // 2],
        "bad/empty.xml": "",
        "bad/undated.xml": text.replace(" RACE_DATE=", " DAY="),
        "bad/page.xml": "<html><body>Try again later</body></html>",
        "bad/shouted.XML": text,
    }
    return files + [
        {**chart, "file_path": path, "content": content}
        for path, content in variants.items()
    ]


def _with_nulls(
    rows: list[dict], columns: tuple | list, rng: random.Random
) -> list[dict]:
    return [
        {**row, **{name: None for name in columns if rng.random() < 0.015}}
        for row in rows
    ]


def _get_values(row: dict, columns: tuple) -> tuple:
    return tuple(row[name] for name in columns)
