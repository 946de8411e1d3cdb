"""Batch and streaming readers for the Parquet tables in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from formline.schema import TABLE_TYPES, to_ddl


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_TYPES[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed race history, with one row per horse, race and chart load."""
    return read_table(spark, data_dir, "race_entries")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model scores for held-out runners, with one row per model and runner."""
    return read_table(spark, data_dir, "scored_entries")


def read_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of downloaded files, with columns `file_path`, `modified_at` and `content`."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "chart_files"), "file_path"
    )


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition a newly read DataFrame by `key` if it has fewer partitions than there are cores.

    Charts and their free text compress so well that a single input split can take minutes to parse or write.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader with recursive file lookup and an optional limit on files per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `input_dir` using the named table's schema."""
    return build_stream_reader(
        spark, to_ddl(TABLE_TYPES[table_name]), files_per_batch
    ).parquet(input_dir)
