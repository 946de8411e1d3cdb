"""Schemas and readers for the text tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from formline.llm.learning import is_held_out

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of `labels` as `label`, excluding the 20% holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", f"{column} AS label")
    )
