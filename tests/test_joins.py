"""Salted and prefiltered joins return the same results as standard joins."""

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from formline.operators import joins
from tests.support import assert_result_rows, get_physical_plan, session_settings

SKEWED_ROWS = [
    {"entry_id": i, "key": ["hot", None, f"cold {i % 30}"][i % 3]} for i in range(300)
]
VALUES = {"hot": 1, None: 2, "cold 2": 3, "unused": 4}


@pytest.fixture
def sides(spark):
    return (
        spark.createDataFrame(SKEWED_ROWS, "entry_id bigint, key string"),
        spark.createDataFrame(list(VALUES.items()), "key string, value bigint"),
    )


@pytest.mark.usefixtures("eager_splitting")
@pytest.mark.parametrize(
    ("how", "match_nulls"),
    [("left", False), ("inner", True), ("semi", True), ("anti", False)],
)
def test_salted_join_does_not_drop_or_duplicate_rows(sides, how, match_nulls):
    values = {
        key: value for key, value in VALUES.items() if key is not None or match_nulls
    }
    expected = {
        "left": [{**row, "value": values.get(row["key"])} for row in SKEWED_ROWS],
        "inner": [
            {**row, "value": values[row["key"]]}
            for row in SKEWED_ROWS
            if row["key"] in values
        ],
        "semi": [row for row in SKEWED_ROWS if row["key"] in values],
        "anti": [row for row in SKEWED_ROWS if row["key"] not in values],
    }
    joined_df = joins.lookup_join(*sides, ["key"], how, match_nulls=match_nulls)
    assert "_salt" in get_physical_plan(joined_df)
    assert_result_rows(joined_df, expected[how])


@pytest.mark.usefixtures("eager_splitting")
def test_repeated_lookup_joins_multiple_lookup_tables(sides):
    df, lookup_df = sides
    matched_rows = [row for row in SKEWED_ROWS if row["key"] in ("hot", "cold 2")]
    with joins.repeated_lookup(df, ["key"], ["entry_id"]) as join:
        for factor in (1, 10):
            result_df = join(lookup_df.withColumn("value", lookup_df.value * factor))
            assert_result_rows(
                result_df,
                [{**row, "value": VALUES[row["key"]] * factor} for row in matched_rows],
            )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "id AS entry_id", "if(id % 3 = 0, 0, id) AS key"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = joins.lookup_join(
            df, spark.range(300_000).selectExpr("id AS key", "id AS value"), ["key"]
        )
        partition_counts_df = (
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(count_if(col("value") == 0))
        )
        hot_key_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(hot_key_counts) == 100_000 and max(hot_key_counts) < 30_000


def test_prefilter_applies_only_within_broadcast_limit(sides, monkeypatch):
    df, lookup_df = sides
    keys_df = lookup_df.filter("value = 3").select("key")
    assert_result_rows(
        joins.prefilter_by_keys(df, ["key"], keys_df),
        [row for row in SKEWED_ROWS if row["key"] == "cold 2"],
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    assert joins.prefilter_by_keys(df, ["key"], keys_df) is df
