"""Tests for file I/O, scratch folders and stored tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from formline.schema import CARD_COLUMNS
from formline.sources import files
from formline.sources.chart_folder import read_chart_folder, write_chart_folder
from formline.sources.csv_files import read_card_files
from formline.sources.scratch import create_scratch_folder, scratch_scope
from formline.sources.stored import StoredTable, month_partition_expr
from tests.support import make_dataframe

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


def chart(*ages: str) -> str:
    entries = "".join(f"<ENTRY><AGE>{age}</AGE></ENTRY>" for age in ages)
    return f"<CHART><RACE>{entries}</RACE></CHART>"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        records, "id bigint, day date, value string"
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), month_partition_expr("day"))


@pytest.fixture
def downloads(tmp_path):
    folder = tmp_path / "my downloads"
    folder.mkdir()
    return folder


def values(table: StoredTable) -> list[str]:
    return sorted(row.value for row in table.read().collect())


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.replace(
        rows((1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, FEBRUARY, "c"), (4, None, "d"))
    )
    unaffected_folders = table.current_folders(["202401", "0"])
    snapshot_df = table.read()
    table.upsert(rows((2, FEBRUARY, "e"), (5, FEBRUARY, "f")), ["id"])
    assert values(table) == ["a", "c", "d", "e", "f"]
    assert table.current_folders(["202401", "0"]) == unaffected_folders
    assert snapshot_df.count() == 4


def test_append_is_idempotent_per_batch_and_replace_overwrites_table(table, rows):
    for batch_id in (0, 1, 1, 0):
        table.append(rows((batch_id, JANUARY, f"batch {batch_id}")), batch_id)
    assert values(table) == ["batch 0", "batch 1"]
    table.replace(rows())
    assert (
        table.exists()
        and values(table) == []
        and table.read().columns == ["id", "day", "value"]
    )


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, JANUARY, "kept")))
    failing_expr = "if(id = 99, raise_error('lost'), 'x') AS value"
    failing_df = spark.range(100).selectExpr(
        "id", "DATE '2024-01-05' AS day", failing_expr
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert values(table) == ["kept"]


def test_upsert_rejects_mismatched_partitioning(spark, table, rows):
    table.replace(rows((1, JANUARY, "a")))
    with pytest.raises(ValueError, match="is partitioned by"):
        StoredTable(spark, table.path, partition_by="id % 2").upsert(
            rows((1, JANUARY, "b")), ["id"]
        )


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    texts = [
        " ",
        " a ",
        "a,b",
        '"',
        '"a"',
        "\\",
        '\\"',
        "a\\",
        "#x",
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        "null",
        "é",
        None,
    ]
    csv_table = StoredTable(spark, str(tmp_path), file_format="csv")
    input_rows = [(text, i, text) for i, text in enumerate(texts)]
    csv_table.replace(
        spark.createDataFrame(input_rows, "head string, id bigint, tail string")
    )
    assert csv_table.read().orderBy("id").collect() == input_rows


def test_read_card_files_assigns_ids_in_line_order(spark, tmp_path):
    header = CARD_COLUMNS[::-1]
    for file_name, horses in {"early.csv": "cba", "late.csv": "z"}.items():
        lines = [
            ",".join(horse if column == "horse_name" else "" for column in header)
            for horse in horses
        ]
        (tmp_path / file_name).write_bytes(
            "\r\n".join([",".join(header), *lines]).encode()
        )
    horses_by_card = {}
    for row in read_card_files(spark, str(tmp_path)).orderBy("card_row_id").collect():
        horses_by_card[row.card_id] = (
            horses_by_card.get(row.card_id, "") + row.horse_name
        )
    assert sorted(horses_by_card.values()) == ["cba", "z"]


def test_read_card_files_rejects_missing_required_column(spark, tmp_path):
    (tmp_path / "card.csv").write_text(",".join(CARD_COLUMNS[1:]))
    with pytest.raises(ValueError, match="lack the columns race_date"):
        read_card_files(spark, str(tmp_path))


def test_chart_paths_round_trip_without_path_traversal(spark, downloads):
    paths = ["a.xml", "a/b/c/d/e.xml", "x/é [1]+%20#.xml"]
    paths += ["../out.xml", "/abs.xml", "_x/.y.xml", "c:d.xml", "encoded%a.xml"]
    archive_rows = [
        {"file_path": path, "content": path} for path in [*paths, "b.XML", "c.xml.tmp"]
    ]
    write_chart_folder(
        make_dataframe(spark, "chart_files", archive_rows), str(downloads)
    )
    result_rows = (
        read_chart_folder(spark, str(downloads))
        .select("file_path", "content")
        .collect()
    )
    assert sorted(result_rows) == sorted(zip(paths, paths, strict=True))
    assert list(downloads.parent.iterdir()) == [downloads]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_folder = create_scratch_folder(spark, "test")
    second_folder = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_folder != second_folder and Path(first_folder).parent == Path(
        checkpoint_dir
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    before = create_scratch_folder(spark, "test")
    with scratch_scope():
        inside = create_scratch_folder(spark, "test")
    after = create_scratch_folder(spark, "test")
    assert [files.exists(spark, folder) for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]
