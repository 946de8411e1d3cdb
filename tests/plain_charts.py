"""Reference chart parser that uses the Python standard library to compute expected results for the Spark jobs."""

import math
import re
from datetime import datetime
from xml.etree import ElementTree

from formline.functions.packing import ENTRY_ARRAYS
from formline.schema import BLANK_COLUMNS, ENTRY_TYPES
from formline.sources.selector import STANDARD_SELECTOR, Selector


def parse_xml(content: str) -> ElementTree.Element | None:
    """Return the document's root element, or None if the XML is malformed."""
    try:
        return ElementTree.fromstring(content)
    except ElementTree.ParseError:
        return None


def select(files: list[dict], selector: Selector) -> list[dict]:
    """Extract the selector's fields as strings for every entry in the well-formed `.xml` files."""
    roots = {
        file["file_path"]: parse_xml(file["content"])
        for file in files
        if file["file_path"].endswith(".xml")
    }
    track_paths = {name: f"TRACK/{path}" for name, path in selector.track.items()}
    return [
        {"file_path": file_path, "race_seq": race_seq, "entry_seq": entry_seq}
        | _extract_text_fields(root, {**selector.root, **track_paths})
        | _extract_text_fields(race, selector.race)
        | _extract_text_fields(entry, selector.entry)
        for file_path, root in roots.items()
        if root is not None
        for race_seq, race in enumerate(root.iterfind("RACE"))
        for entry_seq, entry in enumerate(race.iterfind("ENTRY"))
    ]


def flatten_charts(
    files: list[dict], selector: Selector = STANDARD_SELECTOR
) -> list[dict]:
    """Flatten charts into one row per entry with the 68 string columns."""
    rows = select(files, selector)
    for row in rows:
        name_parts = row["jockey_first_name"], row["jockey_last_name"]
        row["jockey_full_name"] = " ".join(name_parts) if all(name_parts) else None
    return rows


def cast_rows(files: list[dict], selector: Selector = STANDARD_SELECTOR) -> list[dict]:
    """Cast the flattened rows to the entry schema, dropping rows where any cast fails."""
    valid_rows = []
    for row in flatten_charts(files, selector):
        row |= {name: None for name in BLANK_COLUMNS if row[name] == " "}
        typed_values = {
            name: cast_value(row[name], sql_type)
            for name, sql_type in ENTRY_TYPES.items()
            if row[name] is not None
        }
        if None not in typed_values.values():
            valid_rows.append(row | typed_values)
    return valid_rows


def cast_value(text: str, sql_type: str):
    """Cast a string to a SQL type, returning None if the cast fails."""
    try:
        if sql_type == "bigint" and set(text) <= set("+-0123456789"):
            return int(text) if -(2**63) <= int(text) < 2**63 else None
        if sql_type == "double" and set(text) <= set("+-0123456789.eE"):
            return float(text) if math.isfinite(float(text)) else None
        if sql_type == "date" and re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?", text, re.ASCII
        ):
            return datetime.fromisoformat(text).date()
    except ValueError:
        return None
    return text if sql_type == "string" else None


def pack_array_columns(rows: list[dict]) -> list[dict]:
    """Pack each group of related columns into a list, modifying the rows in place."""
    for row in rows:
        row |= {
            name: [row.pop(column) for column in columns]
            for name, columns in ENTRY_ARRAYS.items()
        }
    return rows


def _extract_text_fields(
    element: ElementTree.Element, paths: dict[str, str]
) -> dict[str, str | None]:
    return {
        name: (
            element.get(path[1:]) if path.startswith("@") else element.findtext(path)
        )
        or None
        for name, path in paths.items()
    }
