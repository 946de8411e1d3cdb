"""Check the XML chart queries against the pure-Python reference parser."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from formline.queries import ingest, quality, steps, streams
from formline.schema import CHART_LOCATOR, ENTRY_TYPES
from formline.sources.selector import STANDARD_SELECTOR, Selector
from tests import plain_charts
from tests.support import assert_result_rows, read_rows


@pytest.fixture(scope="module")
def files(awkward_dir):
    return read_rows(awkward_dir, "chart_files")


@pytest.fixture(scope="module")
def roots(files):
    xml_files = [file for file in files if file["file_path"].endswith(".xml")]
    return {
        file["file_path"]: plain_charts.parse_xml(file["content"]) for file in xml_files
    }


def count_rows_per_file(rows: list[dict]) -> Counter:
    return Counter(row["file_path"] for row in rows)


def get_meeting_key(row: dict) -> tuple:
    return row["race_date"], row["track_code"]


def test_flatten_charts(spark, awkward_dir, files):
    assert_result_rows(
        ingest.flatten_charts(spark, awkward_dir),
        plain_charts.pack_array_columns(plain_charts.flatten_charts(files)),
    )


@pytest.mark.parametrize("query", [ingest.ingest_charts, streams.stream_chart_ingest])
def test_batch_and_streaming_ingest(spark, awkward_dir, files, query):
    assert_result_rows(
        query(spark, awkward_dir),
        plain_charts.pack_array_columns(plain_charts.cast_rows(files)),
    )


def test_custom_selector(spark, awkward_dir, files):
    expected = plain_charts.select(files, Selector.from_json(ingest.PAYOFF_SELECTOR))
    assert_result_rows(ingest.chart_custom_selector(spark, awkward_dir), expected)


def test_ingest_with_selector_overrides(spark, awkward_dir, files):
    overrides = Selector.from_json(ingest.EDITED_SELECTOR)
    levels = {
        level: {**getattr(STANDARD_SELECTOR, level), **paths}
        for level, paths in vars(overrides).items()
    }
    result_df = ingest.ingest_with_selector(spark, awkward_dir)
    expected = plain_charts.cast_rows(files, Selector(**levels))
    assert result_df.columns[-4:] == [
        "official_final_position",
        "first_scratch",
        "double_payoff",
        "win_payoff",
    ]
    assert_result_rows(
        result_df, [{name: row[name] for name in result_df.columns} for row in expected]
    )


@pytest.mark.parametrize(
    ("query", "width"),
    [
        (steps.xml_flatten_entries, 4),
        (steps.chart_union, 4),
        (steps.point_of_call_pivot, 12),
        (steps.xml_path_select, 55),
    ],
)
def test_partial_selections(spark, awkward_dir, files, query, width):
    result_df = query(spark, awkward_dir)
    assert len(result_df.columns) == len(CHART_LOCATOR) + width
    assert_result_rows(
        result_df, plain_charts.select(files, STANDARD_SELECTOR.only(result_df.columns))
    )


def test_scan_finds_every_xml_file(spark, awkward_dir, roots):
    expected = [
        {
            "file_path": path,
            "malformed": root is None,
            "race_date": None if root is None else root.get("RACE_DATE"),
            "races": None if root is None else len(root.findall("RACE")),
        }
        for path, root in roots.items()
    ]
    assert_result_rows(steps.xml_chart_scan(spark, awkward_dir), expected)


def test_snapshot_is_reused_until_refreshed(spark, awkward_dir, files):
    initial_files = [
        file
        for file in files
        if file["modified_at"] < datetime(2024, 10, 1, tzinfo=UTC)
    ]
    expected = [
        {"run": run, "file_path": path, "action": action, "entries": entry_count}
        for run, action, snapshot_files in [
            (1, "built", initial_files),
            (2, "reused", initial_files),
            (3, "refreshed", files),
        ]
        for path, entry_count in count_rows_per_file(
            plain_charts.flatten_charts(snapshot_files)
        ).items()
    ]
    assert_result_rows(ingest.snapshot_reuse(spark, awkward_dir), expected)


def test_resumed_ingest_accounts_for_every_file(spark, awkward_dir, files, roots):
    parsed_counts = count_rows_per_file(plain_charts.flatten_charts(files))
    loaded_counts = count_rows_per_file(plain_charts.cast_rows(files))
    modified_times = {file["file_path"]: file["modified_at"] for file in files}
    expected = [
        {
            "file_path": path,
            "delivery": date(
                modified_times[path].year,
                (modified_times[path].month - 1) // 3 * 3 + 1,
                1,
            ),
            "status": "malformed" if root is None else "loaded",
            "rows_loaded": loaded_counts[path],
            "rows_rejected": parsed_counts[path] - loaded_counts[path],
        }
        for path, root in roots.items()
    ]
    assert_result_rows(ingest.resume_chart_ingest(spark, awkward_dir), expected)


@pytest.mark.usefixtures("eager_splitting")
def test_merge_overwrites_each_meeting_with_its_latest_file(spark, awkward_dir, files):
    sort_keys = {
        file["file_path"]: (file["modified_at"], file["file_path"]) for file in files
    }
    incoming_rows = [
        row for row in plain_charts.cast_rows(files) if None not in get_meeting_key(row)
    ]
    latest_files = {
        get_meeting_key(row): row["file_path"]
        for row in sorted(incoming_rows, key=lambda row: sort_keys[row["file_path"]])
    }
    merged_rows = [
        (row["file_path"], row["race_seq"], row)
        for row in incoming_rows
        if latest_files[get_meeting_key(row)] == row["file_path"]
    ]
    existing_rows = read_rows(awkward_dir, "race_entries")
    merged_rows += [
        ("history", row["entry_id"], row)
        for row in existing_rows
        if get_meeting_key(row) not in latest_files
    ]
    assert any(get_meeting_key(row) in latest_files for row in existing_rows)
    expected = [
        {
            "origin": origin,
            "origin_id": origin_id,
            **{name: row[name] for name in ("entry_seq", *ENTRY_TYPES)},
        }
        for origin, origin_id, row in merged_rows
    ]
    assert_result_rows(
        ingest.merge_new_charts(spark, awkward_dir),
        plain_charts.pack_array_columns(expected),
    )


def test_file_audit(spark, awkward_dir, files, roots):
    expected, first_path_by_content = [], {}
    for path, content in sorted((file["file_path"], file["content"]) for file in files):
        row = {"file_path": path, "status": "malformed" if path in roots else "ignored"}
        row |= dict.fromkeys(["races", "empty_races", "entries", "copy_of"])
        if (root := roots.get(path)) is not None:
            entry_counts = [len(race.findall("ENTRY")) for race in root.findall("RACE")]
            has_meeting_key = root.get("RACE_DATE") and root.findtext("TRACK/CODE")
            status = (
                "no_entries"
                if not any(entry_counts)
                else "ok" if has_meeting_key else "unkeyed"
            )
            row |= {
                "status": status,
                "races": len(entry_counts),
                "empty_races": entry_counts.count(0),
                "entries": sum(entry_counts),
            }
            if (
                status == "ok"
                and first_path_by_content.setdefault(content, path) != path
            ):
                row["copy_of"] = first_path_by_content[content]
        expected.append(row)
    assert {row["status"] for row in expected} == {
        "ignored",
        "malformed",
        "no_entries",
        "unkeyed",
        "ok",
    }
    assert_result_rows(quality.chart_file_audit(spark, awkward_dir), expected)
