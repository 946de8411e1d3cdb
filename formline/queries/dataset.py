"""Shared helpers that build query inputs from the tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from formline.plans import incremental
from formline.plans.features import TrainingTable, build_training_table, prepare_history
from formline.plans.ingest import load_cards
from formline.plans.validation import get_valid_rows, validate_cards
from formline.sources.chart_folder import write_chart_folder
from formline.sources.csv_files import write_csv
from formline.sources.scratch import materialize, create_scratch_folder
from formline.sources.stored import StoredTable
from formline.sources.tables import (
    read_charts,
    read_entries,
    read_table,
    ensure_min_partitions,
)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the directory for tables and models: `output` if set, otherwise a scratch directory for this run only."""
    return output or create_scratch_folder(spark, "output")


def unpack_charts(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived chart downloads and return the root directory."""
    charts_dir = create_scratch_folder(spark, "downloads")
    write_chart_folder(read_charts(spark, data_dir), charts_dir)
    return charts_dir


def unpack_csv(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Unpack a table of CSV records into files and return their directory."""
    csv_dir = f"{create_scratch_folder(spark, 'csv')}/{table_name}"
    records = read_table(spark, data_dir, table_name)
    write_csv(ensure_min_partitions(records, key=records.columns[0]), csv_dir)
    return csv_dir


def load_cards_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load cards from CSV files, quarantine invalid rows and return the valid ones."""
    return load_cards(
        spark,
        unpack_csv(spark, data_dir, "race_cards"),
        resolve_output_folder(spark, output),
    )


def read_valid_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `load_cards_from_csv`, cast directly from the archived table."""
    return materialize(
        get_valid_rows(validate_cards(read_table(spark, data_dir, "race_cards"))),
        "cards",
    )


def build_merged_history(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the history under `output`, merge the downloaded charts into it and return the result."""
    history = incremental.history_table(spark, f"{output}/history")
    history.replace(incremental.with_history_origin(read_entries(spark, data_dir)))
    incremental.merge_charts(
        read_charts(spark, data_dir),
        history,
        StoredTable(spark, f"{output}/quarantine"),
    )
    return history.read()


def leak_free_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the history with trainer rates computed from prior days only."""
    return prepare_history(read_entries(spark, data_dir), "prior_days")


def stored_training_table(
    history: DataFrame,
    target_type: str = "place",
    output: str | None = None,
    compact: bool = True,
) -> TrainingTable:
    """Build and save the training table for a prepared history, by default as a compact working copy."""
    output_dir = resolve_output_folder(history.sparkSession, output)
    return build_training_table(history, target_type).save(
        f"{output_dir}/training_table", compact
    )
