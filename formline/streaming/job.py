"""Base class for streaming jobs, providing checkpointing and exactly-once table writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formline.sources import files
from formline.sources.scratch import cached, scratch_scope
from formline.sources.stored import StoredTable
from formline.streaming.tables import ChangeLog, IndexedTable

# Prevents jobs that start concurrently from saving each other's shuffle partition override as the original value.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under `output`.

    Results can arrive years late and must still be processed, so no job uses a watermark. State that grows
    with the input is stored in tables, which batches use only for appends and key lookups. Only small
    aggregates are held in Spark's state store.
    """

    output_mode = "append"

    # Whether to cache and fully evaluate each batch before writing it. This avoids reparsing input, and a
    # stateful query requires it even for a batch that is already committed to the tables.
    caches_batches = True

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.checkpoint = f"{output}/checkpoint"
        self._tables: list[StoredTable] = []

    def start(
        self,
        *streams: DataFrame,
        available_now: bool = False,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Args:
            streams: The input streaming DataFrames.
            available_now: Whether to stop after processing the files that are currently available.
            state_partitions: Number of state store partitions for an aggregating job. Defaults to the session's
                shuffle partitions. Spark fixes this at the first start and commits each partition in every batch.
        """
        if not files.exists(self.spark, self.checkpoint) and any(
            table.last_batch() >= 0 for table in self._tables
        ):
            raise RuntimeError(
                f"{self.checkpoint} is gone, so new batches would be taken for those already stored"
            )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.handle)
        )
        with (
            self._state_partitions(state_partitions)
            if state_partitions
            else nullcontext()
        ):
            return (
                writer.trigger(availableNow=True) if available_now else writer
            ).start()

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. By default, return the single input unchanged."""
        (stream_df,) = streams
        return stream_df

    def handle(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch of the transformed stream."""
        with scratch_scope(), (
            cached(batch_df) if self.caches_batches else nullcontext()
        ):
            if self.caches_batches:
                batch_df.count()
            self.store(batch_df, batch)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Write a micro-batch to the tables. Must be idempotent, as a batch may be retried after a restart."""

    def compact(self) -> None:
        """Compact the keyed tables, dropping superseded rows. Call this periodically between runs."""
        if all(table.exists() for table in self._tables):
            for attribute in vars(self).values():
                if isinstance(attribute, ChangeLog | IndexedTable):
                    attribute.compact()

    def table(self, name: str) -> StoredTable:
        """Register and return a table under the job's output folder."""
        self._tables.append(StoredTable(self.spark, f"{self.output}/{name}"))
        return self._tables[-1]

    @contextmanager
    def _state_partitions(self, num_partitions: int) -> Iterator[None]:
        """Override the session's shuffle partitions while a query starts, since there is no per-query option."""
        conf_key = "spark.sql.shuffle.partitions"
        with _START_LOCK:
            original_value = self.spark.conf.get(conf_key)
            self.spark.conf.set(conf_key, num_partitions)
            try:
                yield
            finally:
                self.spark.conf.set(conf_key, original_value)
