"""Run an operator as a series of materialized steps to limit disk usage and tolerate executor loss."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from formline.operators.settings import tuned
from formline.sources.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_to_scratch(
    df: DataFrame, purpose: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back. Its shuffle files are cleaned up immediately.

    `settings` are applied to the session during the write and must not affect any results.
    """
    return _write(df, create_scratch_folder(df.sparkSession, purpose), settings or {})


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete everything materialized in the `with` block except one table saved with the yielded function."""
    folder = create_scratch_folder(spark, purpose)
    with scratch_scope():
        yield lambda df: _write(df, folder, {})


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once. Each task shuffles one row per key, even for hot keys."""
    aggregations = [F.min(name).alias(name) for name in df.columns if name not in keys]
    key_counts = df.groupBy(*keys).agg(count("*").alias("occurrences"), *aggregations)
    return key_counts.filter("occurrences = 1").drop("occurrences")


def _write(df: DataFrame, folder: str, settings: Mapping[str, str]) -> DataFrame:
    spark = df.sparkSession
    with tuned(spark, {_SHUFFLE_CLEANUP_SETTING: "true", **settings}):
        df.write.parquet(f"{folder}/rows", compression="zstd")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")
