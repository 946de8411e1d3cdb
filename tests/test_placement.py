"""Full entry rows, including free-text columns, are shuffled once per write of the enriched history."""

from datetime import date
from formline.plans.placement import Placement
from tests.support import make_dataframe


def make_trainer_runs(spark):
    """Create synthetic entries for one trainer in six races over three months."""
    common_fields = {
        "track_code": "AA",
        "trainer_first_name": "Ann",
        "trainer_last_name": "Lee",
        "footnotes": "won easily",
    }
    rows = [
        {
            "race_date": date(2024, month, 1),
            "race_number": race_number,
            "horse_name": f"{race_number}-{position}",
            **common_fields,
        }
        | {"official_final_position": position, "dollar_odds": 1.5 * position}
        for month in (1, 2, 3)
        for race_number in (1, 2)
        for position in (1, 2, 3, 4)
    ]
    return make_dataframe(spark, "race_entries", rows)


def test_partitions_are_balanced_when_months_are_skewed(spark):
    race_date_expr = (
        "DATE '2024-01-01' + if(id < 50000, 0, int(id DIV 8 % 400)) AS race_date"
    )
    entries_df = spark.range(60_000).selectExpr(
        "id AS entry_id",
        race_date_expr,
        "'AA' AS track_code",
        "id DIV 8 AS race_number",
    )
    placement = Placement.of(entries_df)
    partition_sizes = (
        placement.attach(entries_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 1.2 * 60_000 / placement.tasks
