"""Task counts for stages that adaptive query execution cannot size, as shuffle bytes do not reflect their cost."""

from pyspark.sql import SparkSession

# Rows per task for which both sides of a join can be sorted in memory, assuming up to 0.5 KB per row.
ROWS_PER_SORT = 400_000


def compute_task_count(spark: SparkSession, work: int, least: int, most: int) -> int:
    """Return one task per core, adjusted to keep the work per task roughly between `least` and `most`."""
    return min(
        max(spark.sparkContext.defaultParallelism, 1 + work // most), 1 + work // least
    )


def get_shuffle_conf(spark: SparkSession, rows: int) -> dict[str, str]:
    """Return config that adds shuffle partitions if the session has too few to sort this many rows without spilling."""
    conf_key = "spark.sql.shuffle.partitions"
    required_partitions = -(-rows // ROWS_PER_SORT)
    return (
        {conf_key: str(required_partitions)}
        if required_partitions > int(spark.conf.get(conf_key))
        else {}
    )
