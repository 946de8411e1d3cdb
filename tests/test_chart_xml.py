"""Check that chart parsing in Spark matches a conforming XML parser. The malformed documents are synthetic."""

import pytest

from formline.sources import chart_xml
from formline.sources.chart_xml import IS_MALFORMED_FILE, flatten_charts
from formline.sources.selector import STANDARD_SELECTOR, FieldPath, Selector, PathStep
from tests import plain_charts
from tests.support import (
    assert_result_rows,
    make_dataframe,
    get_physical_plan,
    read_rows,
)

SELECTOR = Selector(
    root={"day": "@RACE_DATE"},
    track={"code": "CODE"},
    race={"number": "@NUMBER", "payoff": "WAGERS/WAGER[@KIND='EXACTA']/PAYOFF"},
    entry={
        "name": "NAME",
        "venue": "LAST_PP/TRACK/NAME",
        "note": 'NOTE[@BY="O\'Day"]',
        "sex": "SEX",
        "sex_code": "SEX/CODE",
    },
)


def chart(entry_xml: str) -> str:
    return f"<CHART><RACE><ENTRY>{entry_xml}</ENTRY></RACE></CHART>"


WELL_FORMED = [
    chart("<NAME> </NAME>"),
    chart("<NAME/><NAME>second</NAME>"),
    chart(
        "<NAME>a &amp; &#233;<![CDATA[ <name> ]]><!-- <NAME>x</NAME> -->b\r\nc</NAME>"
    ),
    chart("<name>lower</name><Name>mixed</Name><NAME>exact</NAME>"),
    chart("<OTHER><NAME>deeper</NAME></OTHER>"),
    chart("<LAST_PP/><LAST_PP><TRACK/><TRACK><NAME>third</NAME></TRACK></LAST_PP>"),
    chart(
        "<NOTE BY='x'>no</NOTE><NOTE BY=\"O'Day\">yes</NOTE><SEX>mare<CODE>M</CODE></SEX>"
    ),
    chart("") + "\n<!-- saved from </CHART> -->\n",
    "﻿<?xml version='1.0'?><!-- note --><!DOCTYPE CHART>"
    + chart("<NAME>after a prolog</NAME>"),
    "<results RACE_DATE=''><RACE NUMBER='1'/><race><ENTRY/></race><RACE NUMBER=' 2'><ENTRY/><ENTRY/></RACE></results>",
    "<RACE><RACE><ENTRY/></RACE><TRACK/><TRACK><CODE>late</CODE></TRACK></RACE>",
    "<C><RACE><WAGERS><WAGER KIND='exacta'><PAYOFF>1</PAYOFF></WAGER><WAGER KIND='EXACTA'/></WAGERS><ENTRY/>"
    "<WAGERS><WAGER KIND='EXACTA'><PAYOFF>2</PAYOFF></WAGER></WAGERS></RACE></C>",
    "<CHART/>",
    '<!DOCTYPE CHART [<!ENTITY h "Alder"><!ENTITY n "<NAME>&h; II</NAME>">]>'
    + chart("&n;"),
    "<C race_date='no'><RACE number='1' NUMBER='2'><WAGERS><WAGER kind='EXACTA'><PAYOFF>1</PAYOFF></WAGER></WAGERS>"
    "<ENTRY/></RACE><RACE Number='3'><ENTRY/></RACE></C>",
    chart("<NAME>a<B>x</B>c</NAME>"),
    chart("<NAME><B>x</B>c</NAME><SEX><CODE>M</CODE>after</SEX>"),
    "<c RACE_DATE='a&#10;&lt;\"'><x/><RACE><ENTRY><NAME>a&#13;&amp;]]&gt;</NAME></ENTRY></RACE></c>",
    "<C xmlns='urn:other'><RACE><ENTRY/></RACE></C>",
]
MALFORMED = [
    "",
    " ",
    "plain text",
    chart("<NAME>cut")[:-20],
    chart("<NAME>a</name>"),
    chart("<NAME>&nbsp;</NAME>"),
    chart("<UNREAD><OPEN></UNREAD>"),
    chart("") * 2,
    chart("") + "tail",
    "<CHART/><CHART/>",
    "<CHART/></CHART>",
    " <?xml version='1.0'?>" + chart(""),
    chart("<NAME>\uffff</NAME>"),
    chart("<UNBOUND:NAME/>"),
    '<!DOCTYPE CHART [<!ENTITY h SYSTEM "file:///etc/hostname">]>'
    + chart("<NAME>&h;</NAME>"),
]


def make_file_rows(documents: list[str]) -> list[dict]:
    return [
        {"file_path": f"{i}.xml", "content": content}
        for i, content in enumerate(documents)
    ]


def test_path_selection_matches_reference_parser(spark):
    files = make_file_rows(WELL_FORMED)
    assert all(plain_charts.parse_xml(content) is not None for content in WELL_FORMED)
    assert_result_rows(
        flatten_charts(make_dataframe(spark, "chart_files", files), SELECTOR),
        plain_charts.select(files, SELECTOR),
    )


def test_each_malformed_file_produces_one_marker_row(spark):
    assert all(plain_charts.parse_xml(content) is None for content in MALFORMED)
    flattened_df = flatten_charts(
        make_dataframe(spark, "chart_files", make_file_rows(MALFORMED)), SELECTOR
    )
    marker_rows = flattened_df.selectExpr("file_path", IS_MALFORMED_FILE).collect()
    assert sorted(marker_rows) == sorted(
        (file["file_path"], True) for file in make_file_rows(MALFORMED)
    )


def test_selector_supports_lowercase_tags_and_omitted_entry_level(spark):
    files = make_file_rows(
        [
            "<c><RACE><GOING>no</GOING><going>soft</going><ENTRY><NAME>a</NAME></ENTRY><ENTRY/></RACE></c>"
        ]
    )
    selector = Selector(race={"going": "going"})
    assert_result_rows(
        flatten_charts(make_dataframe(spark, "chart_files", files), selector),
        plain_charts.select(files, selector),
    )


def test_flattening_parses_once_and_does_not_shuffle(spark, small_dir):
    flattened_df = flatten_charts(
        spark.read.parquet(f"{small_dir}/chart_files.parquet")
    ).filter(f"NOT {IS_MALFORMED_FILE}")
    plan = get_physical_plan(flattened_df)
    assert plan.count("from_xml(") == 1 and "Exchange" not in plan


def test_most_sample_charts_parse_without_rewriting(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(chart_xml._Element, "rewritten", lambda *_: "")
    files_df = spark.read.parquet(f"{medium_dir}/chart_files.parquet")
    expected = plain_charts.select(
        read_rows(medium_dir, "chart_files"), STANDARD_SELECTOR
    )
    assert flatten_charts(files_df).filter(
        f"NOT {IS_MALFORMED_FILE}"
    ).count() > 0.9 * len(expected)


def test_parses_path_into_steps():
    assert FieldPath.of("A/B[@K='x/y']/@C") == FieldPath(
        (PathStep("A"), PathStep("B", "K", "x/y")), "C"
    )


@pytest.mark.parametrize("path", ["", "A/", "/A", "A//B", "A[1]", "*", "@A/B"])
def test_rejects_unsupported_paths(path):
    with pytest.raises(ValueError, match="Unsupported chart path"):
        FieldPath.of(path)


def test_selector_rejects_duplicate_column_names():
    with pytest.raises(ValueError, match="more than one level: name"):
        Selector(track={"name": "NAME"}, entry={"name": "NAME"})
