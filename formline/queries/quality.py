"""Data quality checks and cleanup for the downloaded charts, the snapshot and the history."""

from pyspark.sql import DataFrame, SparkSession

from formline.functions.packing import pack_entries
from formline.plans import pointers, quality
from formline.queries.dataset import resolve_output_folder
from formline.sources.scratch import create_scratch_folder
from formline.sources.stored import StoredTable
from formline.sources.tables import read_charts, read_entries, read_table


def chart_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each downloaded chart file as valid, malformed, empty or duplicate."""
    return quality.audit_chart_files(read_charts(spark, data_dir))


def snapshot_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all snapshot values that fail to cast, so they can be fixed in a single pass."""
    return quality.find_cast_errors(read_table(spark, data_dir, "snapshot_rows"))


def snapshot_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and single-space values per snapshot column to show which need blank-to-null conversion."""
    return quality.profile_blanks(read_table(spark, data_dir, "snapshot_rows"))


def repeated_entry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entry keys, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_entry_keys(read_entries(spark, data_dir))


def latest_chart_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history to the latest load of each meeting and return the stored result."""
    compacted_table = StoredTable(spark, create_scratch_folder(spark, "compacted"))
    compacted_table.replace(quality.get_latest_loads(read_entries(spark, data_dir)))
    return pack_entries(compacted_table.read().drop("loaded_at"))


def race_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each race's integrity violations that would distort features, such as not having exactly one winner."""
    return quality.check_race_integrity(read_entries(spark, data_dir))


def pointer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved previous-start pointers and failures by reason, per track and month."""
    return quality.audit_pointers(read_entries(spark, data_dir))


def repair_pointers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relink pointers that are broken or cause leakage, save the history and return each entry's previous start."""
    history_path = f"{resolve_output_folder(spark, output)}/linked_history"
    return pointers.store_linked_history(read_entries(spark, data_dir), history_path)


def missing_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meetings referenced by pointers but missing from the history, so their charts can be backfilled."""
    return quality.find_missing_meetings(read_entries(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of horse and trainer names, which break lookups and fragment their statistics."""
    return quality.find_name_variants(read_entries(spark, data_dir))
