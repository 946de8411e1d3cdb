"""Read and write CSV files with headers, preserving single spaces, quotes, backslashes and line breaks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from formline.schema import (
    CARD_COLUMNS,
    CARD_ID_TYPES,
    ENTRY_TYPES,
    TABLE_TYPES,
    to_ddl,
)
from formline.sources.tables import build_stream_reader

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}

# A multi-line file is read sequentially by one task, so this ID increases with the line number.
_ROW_ID_EXPR = "monotonically_increasing_id()"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files with headers."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read flattened charts as `row_id` and the 68 entry columns as strings. `row_id` is generated if absent."""
    return _read_csv_as_strings(
        spark, path, list(ENTRY_TYPES), {"row_id": "bigint"}, {"row_id": _ROW_ID_EXPR}
    )


def read_card_files(spark: SparkSession, path: str) -> DataFrame:
    """Read cards as `card_row_id`, `card_id`, `received_at` and the 17 card columns as strings.

    If the files have only the 17 columns, each is treated as one card, with its modification time as `received_at`.
    """
    default_exprs = {
        "card_row_id": _ROW_ID_EXPR,
        "card_id": "xxhash64(_metadata.file_path)",
        "received_at": "_metadata.file_modification_time",
    }
    return _read_csv_as_strings(spark, path, CARD_COLUMNS, CARD_ID_TYPES, default_exprs)


def stream_card_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream card files as they arrive anywhere under a folder. The files must include the ID columns."""
    return (
        build_stream_reader(spark, to_ddl(TABLE_TYPES["race_cards"]), files_per_batch)
        .options(**CSV_OPTIONS)
        .csv(folder)
    )


def _read_csv_as_strings(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    id_types: Mapping[str, str],
    default_exprs: Mapping[str, str],
) -> DataFrame:
    """Read CSV files without schema inference, matching columns by header name rather than position."""
    raw_df = spark.read.options(**CSV_OPTIONS, recursiveFileLookup=True).csv(path)
    missing = [name for name in columns if name not in raw_df.columns]
    if missing:
        raise ValueError(
            f"The CSV files at {path} lack the columns {', '.join(missing)}"
        )
    id_exprs = [
        f"CAST({name if name in raw_df.columns else default_exprs[name]} AS {sql_type}) AS {name}"
        for name, sql_type in id_types.items()
    ]
    return raw_df.selectExpr(*id_exprs, *columns)
