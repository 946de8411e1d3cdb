"""Streaming jobs that process incoming charts, results and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from formline.functions.confusion import (
    ACCURACY,
    CONFUSION_COUNT_COLUMNS,
    HAS_VALID_PREDICTION,
    MCC,
    confusion_counts,
)
from formline.functions.expressions import (
    with_expressions,
    aliased_columns,
    struct_of,
    utc_date,
)
from formline.functions.racing import HAS_ENTRY_KEY
from formline.operators.joins import lookup_join, prefilter_by_keys
from formline.operators.windows import top_n_per_group, with_window_aggregates
from formline.plans.ingest import flatten_entries
from formline.plans.lookups import (
    build_previous_start_lookup,
    get_latest_entries,
    with_previous_starts,
)
from formline.plans.trainers import get_trainer_starts, with_trainer_name
from formline.plans.validation import (
    MALFORMED_REASON,
    get_valid_rows,
    validate_charts,
    get_rejected_rows,
)
from formline.schema import ENTRY_KEY, PREVIOUS_START_KEY
from formline.sources.chart_folder import list_chart_files
from formline.streaming.job import StreamJob
from formline.streaming.tables import (
    ChangeLog,
    IndexedTable,
    make_latest_batch_resolver,
)


class ChartIngestJob(StreamJob):
    """Ingests charts from a folder, appending typed entries and quarantining invalid records."""

    def __init__(self, spark: SparkSession, output: str, chart_folder: str):
        super().__init__(spark, output)
        self.chart_folder = chart_folder
        self.entries = self.table("entries")
        self.quarantine = self.table("quarantine")

    def transform(self, files_df: DataFrame) -> DataFrame:
        return validate_charts(flatten_entries(files_df))

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.quarantine.append(get_rejected_rows(batch_df), batch)
        self.entries.append(get_valid_rows(batch_df), batch)

    def quarantine_empty_files(self) -> None:
        """Quarantine empty files, which Spark's file source skips.

        This lists the entire folder, so it does not run per batch. Call it periodically between runs.
        """
        quarantined_df = self.quarantine.read().filter("entry_seq IS NULL")
        empty_files_df = (
            list_chart_files(self.spark, self.chart_folder)
            .filter("size = 0")
            .join(quarantined_df, "file_path", "anti")
        )
        rejected_df = empty_files_df.select(
            "file_path", lit(MALFORMED_REASON).alias("reason")
        )
        self.quarantine.append(
            quarantined_df.limit(0).unionByName(rejected_df, allowMissingColumns=True)
        )


class CurrentResultsJob(StreamJob):
    """Deduplicates results by entry key, keeping the most recently loaded version and an occurrence count."""

    caches_batches = False

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.results = ChangeLog(self.table("results"), self._keep_newest)
        self.quarantine = self.table("quarantine")

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.quarantine.append(
            with_expressions(
                batch_df.filter(f"NOT {HAS_ENTRY_KEY}"), reason="'incomplete entry key'"
            ),
            batch,
        )
        self.results.upsert(
            with_expressions(batch_df.filter(HAS_ENTRY_KEY), times_seen="1L"), batch
        )

    @staticmethod
    def _keep_newest(changes_df: DataFrame) -> DataFrame:
        version_expr = "struct(loaded_at, entry_id)"
        aggregates = {
            "times_seen": "sum(times_seen)",
            "_newest": f"max({version_expr})",
        }
        versions_df = with_window_aggregates(
            changes_df, ENTRY_KEY, ["entry_id"], totals=aggregates
        )
        return versions_df.filter(f"{version_expr} = _newest").drop("_newest")


class TrainerRecordsJob(StreamJob):
    """Maintains each trainer's start count and top-3 rate, as computed for a card dated after all results so far."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.records = ChangeLog(
            self.table("trainers"), make_latest_batch_resolver(["trainer_full_name"])
        )

    def transform(self, entries_df: DataFrame) -> DataFrame:
        aggregates = aliased_columns(
            starts="sum(starts)",
            top3="sum(top3)",
            trainer_win_pct="sum(top3) / sum(starts)",
            last_race_date="max(race_date)",
        )
        return (
            get_trainer_starts(with_trainer_name(entries_df))
            .groupBy("trainer_full_name")
            .agg(*aggregates)
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.records.upsert(batch_df, batch)


class PreviousStartsJob(StreamJob):
    """Links each incoming entry to its previous start, updating the link when that start arrives or is revised.

    `links` is indexed by previous start date and horse, so a late-arriving chart can find the rows that reference it.
    """

    VALUES = (
        "race_date",
        "course_surface",
        "dollar_odds",
        "start_position",
        "official_final_position",
        "speed_rating",
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.links = ChangeLog(
            IndexedTable(self.table("links"), "last_pp_race_date", ["horse_name"]),
            self._best_links,
        )
        self._starts = IndexedTable(self.table("starts"), "race_date", ["horse_name"])

    def transform(self, entries_df: DataFrame) -> DataFrame:
        start_expr = struct_of(
            [
                "entry_id AS previous_entry_id",
                *(f"{name} AS recent_0_{name}" for name in self.VALUES),
            ]
        )
        return entries_df.selectExpr(
            "entry_id", *ENTRY_KEY, *PREVIOUS_START_KEY[:-1], f"{start_expr} AS start"
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        new_starts_df = get_latest_entries(batch_df).select(
            "entry_id", *ENTRY_KEY, "start"
        )
        self._starts.append(new_starts_df, batch)

        candidates_df = prefilter_by_keys(
            self._starts.near(batch_df, "last_pp_race_date"),
            ENTRY_KEY,
            batch_df.select(*PREVIOUS_START_KEY),
        )
        link_columns = ("entry_id", *PREVIOUS_START_KEY, "recent_0_start.*")
        changes_df = with_previous_starts(batch_df, candidates_df, ["start"]).select(
            *link_columns
        )
        if self.links.changes.table.exists():
            existing_links_df = self.links.changes.near(batch_df, "race_date")
            matched_df = lookup_join(
                existing_links_df,
                build_previous_start_lookup(new_starts_df, ["start"], "recent_0_"),
                PREVIOUS_START_KEY,
                "inner",
            )
            is_newer = "previous_entry_id IS NULL OR previous_entry_id < recent_0_start.previous_entry_id"
            changes_df = changes_df.union(
                self._best_links(matched_df).filter(is_newer).select(*link_columns)
            )
        self.links.upsert(changes_df, batch)

    @staticmethod
    def _best_links(changes_df: DataFrame) -> DataFrame:
        return top_n_per_group(changes_df, ["entry_id"], "previous_entry_id DESC")


class ModelMonitorJob(StreamJob):
    """Tracks each model's accuracy and Matthews correlation over 28-day windows that start every Monday (UTC)."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.metrics = ChangeLog(
            self.table("metrics"),
            make_latest_batch_resolver(["model_name", "window_start"]),
        )

    def transform(self, scored_df: DataFrame) -> DataFrame:
        # Windows are aligned to 1970-01-01, a Thursday, so a four-day offset starts them on Monday.
        window = F.window("scored_at", "28 days", "7 days", startTime="4 days")
        counts_df = (
            scored_df.filter(HAS_VALID_PREDICTION)
            .groupBy("model_name", window)
            .agg(*aliased_columns(**confusion_counts()))
        )
        return counts_df.select(
            "model_name",
            *aliased_columns(window_start=utc_date("window.start")),
            *CONFUSION_COUNT_COLUMNS,
            *aliased_columns(accuracy=ACCURACY, mcc=MCC),
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.metrics.upsert(batch_df, batch)
