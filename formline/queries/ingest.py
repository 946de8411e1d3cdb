"""Queries that ingest charts, snapshots and cards into typed tables."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from formline.functions.expressions import aliased_columns, utc_date
from formline.functions.packing import pack_entries
from formline.plans import incremental, ingest
from formline.plans.template import distinct
from formline.queries.dataset import (
    load_cards_from_csv,
    build_merged_history,
    resolve_output_folder,
    unpack_charts,
    unpack_csv,
)
from formline.schema import CHART_LOCATOR, ENTRY_KEY
from formline.sources import chart_xml
from formline.sources.chart_folder import write_chart_folder
from formline.sources.scratch import create_scratch_folder
from formline.sources.selector import Selector
from formline.sources.tables import read_charts

PAYOFF_SELECTOR = Path(__file__).with_name("payoff_selector.json")
EDITED_SELECTOR = Path(__file__).with_name("edited_selector.json")


def flatten_charts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten charts into a CSV snapshot and read it back as one row of raw strings per horse and race."""
    snapshot_path = f"{resolve_output_folder(spark, output)}/snapshot"
    return pack_entries(
        ingest.snapshot_charts(
            spark, unpack_charts(spark, data_dir), snapshot_path
        ).entries
    )


def chart_custom_selector(
    spark: SparkSession, data_dir: str, selector: str | Path = PAYOFF_SELECTOR
) -> DataFrame:
    """Extract chart fields using a custom JSON selector. The default selects scratches and payoffs."""
    rows = chart_xml.flatten_charts(
        read_charts(spark, data_dir), Selector.from_json(selector)
    )
    return rows.filter(f"NOT {chart_xml.IS_MALFORMED_FILE}")


def ingest_charts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a directory tree of charts as cleaned, typed entries. Malformed files and invalid rows are quarantined."""
    return pack_entries(
        ingest.ingest_charts(
            spark, unpack_charts(spark, data_dir), resolve_output_folder(spark, output)
        )
    )


def ingest_with_selector(
    spark: SparkSession,
    data_dir: str,
    selector: str | Path = EDITED_SELECTOR,
    output: str | None = None,
) -> DataFrame:
    """Ingest charts with JSON selector overrides. The default adds payoffs and reads the finish from the last call."""
    overrides = Selector.from_json(selector)
    charts_dir = unpack_charts(spark, data_dir)
    entries = ingest.ingest_charts(
        spark, charts_dir, resolve_output_folder(spark, output), selector=overrides
    )
    standard_columns = (
        "race_purse",
        "pace_call_1",
        "dollar_odds",
        "last_pp_race_date",
        "trainer_first_name",
        "jockey_full_name",
    )
    return entries.select(
        *distinct(
            CHART_LOCATOR,
            ENTRY_KEY,
            standard_columns,
            ["official_final_position"],
            overrides.columns,
        )
    )


def ingest_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a CSV snapshot as cleaned, typed entries numbered in race order. Invalid rows are quarantined."""
    csv_dir = unpack_csv(spark, data_dir, "snapshot_rows")
    return pack_entries(
        ingest.ingest_snapshot(spark, csv_dir, resolve_output_folder(spark, output))
    )


def load_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV card rows whose values all cast to the history's column types."""
    return load_cards_from_csv(spark, data_dir, output).drop("received_at")


def snapshot_reuse(
    spark: SparkSession, data_dir: str, first_run: str = "2024-10-01"
) -> DataFrame:
    """Count entries per file across three snapshot runs: the initial build on `first_run`, a reuse and a refresh."""
    archive = read_charts(spark, data_dir)
    charts_dir = create_scratch_folder(spark, "downloads")
    snapshot_path = create_scratch_folder(spark, "snapshot")

    def run_snapshot(run_number: int, refresh: bool = False) -> DataFrame:
        snapshot = ingest.snapshot_charts(spark, charts_dir, snapshot_path, refresh)
        return snapshot.entries.selectExpr(
            f"{run_number}L AS run", "file_path", f"'{snapshot.action}' AS action"
        )

    is_initial_load = expr(utc_date("modified_at")) < first_run
    write_chart_folder(archive.filter(is_initial_load), charts_dir)
    initial_run = run_snapshot(1)
    write_chart_folder(archive.filter(~is_initial_load), charts_dir)
    runs = initial_run.union(run_snapshot(2)).union(run_snapshot(3, refresh=True))
    return runs.groupBy("run", "file_path", "action").agg(
        *aliased_columns(entries="count(*)")
    )


def resume_chart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load charts in quarterly batches and return the ledger. The first batch simulates an interruption and restart."""
    archive = read_charts(spark, data_dir).selectExpr(
        "*", f"trunc({utc_date('modified_at')}, 'quarter') AS delivery"
    )
    charts_dir = create_scratch_folder(spark, "downloads")
    output_dir = create_scratch_folder(spark, "ingest")
    quarters = sorted(
        row.delivery for row in archive.select("delivery").distinct().collect()
    ) or [None]
    for quarter in quarters:
        write_chart_folder(archive.filter(col("delivery") == quarter), charts_dir)
        if quarter == quarters[0]:
            interrupted_loader = incremental.ChartLoader(spark, charts_dir, output_dir)
            interrupted_loader.claim_new_files(quarter)
            interrupted_loader.write_rows()
        loader = incremental.ChartLoader(spark, charts_dir, output_dir)
        loader.run(quarter)
    return loader.ledger.read()


def merge_new_charts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the downloaded charts into the stored history by meeting and return the result."""
    return pack_entries(
        build_merged_history(spark, data_dir, resolve_output_folder(spark, output))
    )
