"""Tests for strict string casting. The malformed values are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.functions.expressions import quoted
from formline.functions.parsing import strict_cast
from formline.plans.validation import (
    get_valid_rows,
    validate_cards,
    validate_entries,
    get_rejected_rows,
)
from tests import plain_charts
from tests.support import make_dataframe

VALID = {
    "bigint": {
        "07": 7,
        "+3": 3,
        "-999": -999,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    },
    "double": {"+3.40": 3.4, "5": 5.0, ".5": 0.5, "5.": 5.0, "-1E-2": -0.01},
    "date": dict.fromkeys(
        ["2024-02-29", "2024-02-29T23:59:59.000000", "2024-02-29 00:00:00"],
        date(2024, 2, 29),
    ),
}
INVALID = {
    "bigint": [
        " 4",
        "4 ",
        "4\n",
        "18,250",
        "4.0",
        "1e3",
        "9223372036854775808",
        "٤",
        "+",
        "N/A",
    ],
    "double": ["NaN", "Infinity", "1e999", "1d", "0x10", "7-2", " 1.0", ".", "1e"],
    "date": [
        "2021-02-30",
        "2021",
        "2021-9-4",
        "2021-09-04T",
        "2021-09-04T25:00:00",
        "2021-09-04T10:00:00Z",
    ],
}


def collect_cast_values(spark, texts, sql_type) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", strict_cast("text", sql_type)).collect())


@pytest.mark.parametrize("sql_type", VALID)
def test_strict_cast_accepts_only_well_formed_values(spark, sql_type):
    expected = VALID[sql_type] | dict.fromkeys(INVALID[sql_type])
    assert collect_cast_values(spark, expected, sql_type) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("+-.eE019 ", max_size=7), min_size=100, max_size=200),
    st.sampled_from(["bigint", "double"]),
)
def test_numeric_casts_match_python_reference(spark, texts, sql_type):
    assert collect_cast_values(spark, texts, sql_type) == {
        text: plain_charts.cast_value(text, sql_type) for text in texts
    }


def test_rejected_row_lists_all_invalid_values(spark):
    validated_df = validate_entries(
        make_dataframe(
            spark,
            "snapshot_rows",
            [{"race_purse": "18,250", "win_time": " "}, {"weather": ""}],
        )
    )
    (rejected_row,) = get_rejected_rows(validated_df).collect()
    assert rejected_row.reason == "race_purse is not a bigint; win_time is not a double"
    assert [cell.raw_value for cell in rejected_row.invalid_values] == ["18,250", " "]
    assert get_valid_rows(validated_df).select("row_id", "weather").collect() == [
        (2, None)
    ]


def test_single_space_becomes_null_in_specific_chart_columns_but_not_in_cards(spark):
    row = {
        "pace_call_1": " ",
        "trainer_first_name": " ",
        "owner_full_name": "  ",
        "trainer_last_name": " ",
    }
    entry = (
        get_valid_rows(validate_entries(make_dataframe(spark, "snapshot_rows", [row])))
        .select(*row)
        .first()
    )
    assert entry == (None, None, "  ", " ")
    assert (
        get_valid_rows(validate_cards(make_dataframe(spark, "race_cards", [row])))
        .first()
        .trainer_first_name
        == " "
    )


def test_quoted_strings_round_trip_through_sql(spark):
    texts = (
        "O'Neil",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "é\U0001f40e",
        "\\u0041",
        "",
    )
    assert spark.range(1).selectExpr(*map(quoted, texts)).first() == texts
