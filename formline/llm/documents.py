"""Helpers for joining per-document results back to the source rows.

Operators shuffle narrow result rows rather than full documents. The join key is the document id plus a hash
of the text, which distinguishes rows with null or duplicate ids.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, to_json, xxhash64

DOCUMENT_KEY = ("doc_id", "text_hash")
DOCUMENT_KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text`, treating null text as empty."""
    return docs.select(
        col("doc_id").cast("bigint"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def attach(
    docs: DataFrame, results: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left-join `results` to the documents and add the fields of `build_output(result)` as columns.

    `results` must be unique on `DOCUMENT_KEY`. Its other columns are passed to `build_output` as one struct,
    which is null for unmatched documents.
    """
    joined_df, result_col = _join_document_results(docs, results)
    return with_struct_fields(joined_df, build_output(col(result_col))).drop(result_col)


def deduplicate_by_group(docs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Keep one representative document per group, plus all ungrouped documents.

    Args:
        docs: Documents to deduplicate.
        memberships: The `group` of each grouped `DOCUMENT_KEY`, and a `leads` flag marking the representative.
            If a duplicate id flags several rows, the row whose JSON representation sorts first is kept.
    """
    joined_df, result_col = _join_document_results(
        docs, memberships.select(*DOCUMENT_KEY, "group", "leads")
    )
    candidates = joined_df.filter(coalesce(col(result_col)["leads"], lit(True)))
    row_struct = F.struct(
        *(col(f"`{name.replace('`', '``')}`") for name in docs.columns)
    )
    packed_df = candidates.select(
        col(result_col)["group"].alias("group"), row_struct.alias("row")
    )
    deduped_df = (
        packed_df.filter("group IS NOT NULL")
        .groupBy("group")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return packed_df.filter("group IS NULL").union(deduped_df).select("row.*")


def _join_document_results(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, str]:
    left_key, right_key, result_col = (
        unique_column_name(docs, name) for name in ("_key", "_found_key", "_finding")
    )
    value_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    join_key = F.struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    # Force a sort-merge join: results grow with the corpus, and their arrays compress so well that
    # file size is not a safe estimate of broadcast size.
    packed_df = results.select(
        F.struct(*DOCUMENT_KEY).alias(right_key),
        F.struct(*value_cols).alias(result_col),
    ).hint("merge")
    return (
        docs.withColumn(left_key, join_key)
        .join(packed_df, col(left_key) == col(right_key), "left")
        .drop(left_key, right_key),
        result_col,
    )
