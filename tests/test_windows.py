"""Window operators match a pure-Python reference, with and without hot-key splitting."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from formline.operators.skew import find_hot_key_sets, find_hot_keys
from formline.operators.windows import (
    top_n_per_group,
    with_row_number,
    with_window_aggregates,
)
from tests.support import assert_result_rows, get_physical_plan, session_settings

SCHEMA = "id bigint, key string, score double, amount bigint"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_rows(count: int = 900) -> list[dict]:
    rng = random.Random(1)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", None, f"cold {rng.randrange(40)}"]),
            "score": rng.choice([None, 1.5, 1.5, -0.25, float("inf"), rng.random()]),
            "amount": rng.randrange(5),
        }
        for row_id in range(count)
    ]


def score_order(row: dict) -> tuple:
    return row["score"] is not None, row["score"] or 0, row["id"]


def compute_expected_aggregates(rows: list[dict]) -> list[dict]:
    groups = defaultdict(list)
    for row in sorted(rows, key=score_order):
        groups[row["key"]].append(row)
    return [
        {
            **row,
            "so_far": sum(frame_row["amount"] for frame_row in group[: index + 1]),
            "size": len(group),
        }
        for group in groups.values()
        for index, row in enumerate(group)
    ]


def apply_window_aggregates(df):
    return with_window_aggregates(
        df,
        ["key"],
        ["score", "id"],
        running={"so_far": "amount"},
        totals={"size": "count(*)"},
    )


def test_window_aggregates_without_hot_keys_use_one_shuffle_and_no_join(spark):
    result_df = apply_window_aggregates(
        spark.createDataFrame(make_skewed_rows(), SCHEMA)
    )
    plan = get_physical_plan(result_df)
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert_result_rows(result_df, compute_expected_aggregates(make_skewed_rows()))


@pytest.mark.usefixtures("eager_splitting")
def test_hot_key_splitting_does_not_change_result(spark):
    df = spark.createDataFrame(make_skewed_rows(), SCHEMA)
    assert len(find_hot_keys(df, ["key"]).rows_by_hash) == 2
    assert_result_rows(
        apply_window_aggregates(df), compute_expected_aggregates(make_skewed_rows())
    )


@pytest.mark.usefixtures("eager_splitting")
def test_hot_keys_from_unrelated_data_do_not_change_result(spark):
    unrelated_df = spark.range(500).selectExpr(
        "id * 2 AS id", "if(id % 2 = 0, 'cold 3', 'hot') AS key", "1.5D AS score"
    )
    result_df = with_window_aggregates(
        spark.createDataFrame(make_skewed_rows(), SCHEMA),
        ["key"],
        ["score", "id"],
        running={"so_far": "amount"},
        totals={"size": "count(*)"},
        hot=find_hot_keys(unrelated_df, ["key"]),
    )
    assert_result_rows(result_df, compute_expected_aggregates(make_skewed_rows()))


def test_window_aggregates_distribute_hot_key_across_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 10) AS key", "1D AS score", "1 AS amount"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = apply_window_aggregates(df).withColumn("task", spark_partition_id())
        partition_stats = (
            result_df.groupBy("task")
            .agg(count_if(col("size") == 100_000), F.max("so_far"))
            .collect()
        )
    assert max(hot_key_count for _, hot_key_count, _ in partition_stats) < 30_000
    assert max(running_total for _, _, running_total in partition_stats) == 100_000


@pytest.mark.parametrize("count", [0, 1, 900])
def test_with_row_number_assigns_consecutive_global_numbers(spark, count):
    rows = make_skewed_rows(count)
    expected = [
        {**row, "place": row_number}
        for row_number, row in enumerate(sorted(rows, key=score_order), start=1)
    ]
    assert_result_rows(
        with_row_number(spark.createDataFrame(rows, SCHEMA), ["score", "id"], "place"),
        expected,
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    result_df = top_n_per_group(
        spark.createDataFrame(make_skewed_rows(), SCHEMA), ["key"], "id DESC"
    )
    assert "row_number(), 1, Partial" in get_physical_plan(result_df)
    assert_result_rows(
        result_df, list({row["key"]: row for row in make_skewed_rows()}.values())
    )


def test_hot_key_detection_handles_multiple_key_sets_deterministically(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS one", "if(id % 4 < 2, id % 4, id) AS two"
    )
    first_run, second_run = (
        [
            hot_keys.rows_by_hash
            for hot_keys in find_hot_key_sets(df, [["id"], ["one"], ["two"]])
        ]
        for _ in "12"
    )
    assert first_run == second_run and [
        len(row_counts) for row_counts in first_run
    ] == [0, 1, 2]
