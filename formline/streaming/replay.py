"""Replay archived tables through a streaming job in arrival order, for backfills or testing.

An archive is split into three deliveries. The job processes two, then is stopped and restarted for the
third, which also verifies that it can resume from its persisted state alone.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, col, lit

from formline.sources import files
from formline.sources.chart_folder import stream_chart_folder, write_chart_folder
from formline.sources.chart_xml import IS_CHART_FILE
from formline.sources.csv_files import CSV_OPTIONS, stream_card_files
from formline.sources.scratch import create_scratch_folder
from formline.sources.tables import stream_table
from formline.streaming.job import StreamJob
from formline.streaming.results import ChartIngestJob

_DELIVERIES_BY_RUN = ((0, 1), (2,))


class ReplayFeed:
    """Stages an archived table as files and publishes them to a stream's input folder one delivery at a time.

    Args:
        archive_df: The rows to replay.
        name: The table name. Cards are written as CSV, other tables as Parquet.
        arrival: A numeric or timestamp column that defines arrival order. Rows with equal values arrive together.
    """

    def __init__(self, archive_df: DataFrame, name: str, arrival: str):
        self.archive = archive_df
        self._spark = archive_df.sparkSession
        root_dir = create_scratch_folder(self._spark, "feed")
        self._staged = f"{root_dir}/staged"
        self._inbox = f"{root_dir}/inbox"
        files.make_folder(self._spark, self._inbox)
        writer = _with_delivery(archive_df, arrival).write.partitionBy("delivery")
        if name == "race_cards":
            writer.options(**CSV_OPTIONS).csv(self._staged)
            self.stream = stream_card_files(self._spark, self._inbox)
        else:
            writer.parquet(self._staged)
            self.stream = stream_table(self._spark, self._inbox, name)

    def release(self, delivery: int) -> None:
        """Atomically publish all files of a delivery to the input folder."""
        staging_dir = f"{self._staged}/delivery={delivery}"
        if files.exists(self._spark, staging_dir):
            files.publish(self._spark, staging_dir, f"{self._inbox}/{delivery}")


def replay[Job: StreamJob](
    job_factory: Callable[[str], Job],
    *feeds: ReplayFeed,
    state_partitions: int | None = None,
) -> Job:
    """Replay the feeds in full through `job_factory(output_dir)` and return the job with its tables populated."""
    output_dir = create_scratch_folder(feeds[0].archive.sparkSession, "replay")
    for deliveries in _DELIVERIES_BY_RUN:
        job = job_factory(output_dir)
        query = job.start(
            *(feed.stream for feed in feeds), state_partitions=state_partitions
        )
        try:
            for delivery in deliveries:
                for feed in feeds:
                    feed.release(delivery)
                query.processAllAvailable()
        finally:
            query.stop()
    return _ensure_tables_exist(job, *(feed.archive for feed in feeds))


def replay_charts(archive_df: DataFrame) -> ChartIngestJob:
    """Replay chart downloads. Files keep their own paths, so they are written between runs rather than atomically."""
    spark = archive_df.sparkSession
    input_dir = create_scratch_folder(spark, "downloads")
    output_dir = create_scratch_folder(spark, "replay")
    deliveries_df = _with_delivery(archive_df, "modified_at")
    for deliveries in _DELIVERIES_BY_RUN:
        new_files_df = deliveries_df.filter(col("delivery").isin(*deliveries))
        write_chart_folder(new_files_df, input_dir)
        files_per_batch = -(
            -new_files_df.filter(IS_CHART_FILE).count() // len(deliveries)
        )
        job = ChartIngestJob(spark, output_dir, input_dir)
        job.start(
            stream_chart_folder(spark, input_dir, files_per_batch), available_now=True
        ).awaitTermination()
    _ensure_tables_exist(job, archive_df).quarantine_empty_files()
    return job


def _with_delivery(archive_df: DataFrame, arrival_column: str) -> DataFrame:
    arrival_time = col(arrival_column).cast("double")
    quantiles = (
        archive_df.agg(approx_percentile(arrival_time, [1 / 3, 2 / 3], 100)).first()[0]
        or []
    )
    return archive_df.withColumn(
        "delivery", sum(((arrival_time > q).cast("int") for q in quantiles), lit(0))
    )


def _ensure_tables_exist[Job: StreamJob](job: Job, *archive_dfs: DataFrame) -> Job:
    """Create the job's tables by processing an empty batch if no batch was ever committed."""
    if not files.exists(job.spark, f"{job.checkpoint}/commits/0"):
        job.handle(job.transform(*(df.limit(0) for df in archive_dfs)), batch=0)
    return job
