"""Queries that replay the archives through the streaming jobs, including a restart, and return the final tables."""

from pyspark.sql import DataFrame, SparkSession

from formline.functions.packing import pack_entries
from formline.models.classifier import fit_classifier
from formline.models.workflow import save_model
from formline.plans.features import pack_features
from formline.plans.template import distinct
from formline.queries.dataset import leak_free_history, stored_training_table
from formline.schema import ENTRY_KEY, ENTRY_TYPES, PREVIOUS_START_KEY, RACE_KEY
from formline.sources.scratch import create_scratch_folder
from formline.sources.tables import (
    read_charts,
    read_entries,
    read_scores,
    read_table,
    ensure_min_partitions,
)
from formline.streaming.cards import (
    CardFeaturesJob,
    CardScoringJob,
    CardSettlementJob,
    IndexedHistory,
)
from formline.streaming.replay import ReplayFeed, replay, replay_charts
from formline.streaming.results import (
    CurrentResultsJob,
    ModelMonitorJob,
    PreviousStartsJob,
    TrainerRecordsJob,
)


def stream_chart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each chart in the download folder exactly once and return the typed entries."""
    return pack_entries(replay_charts(read_charts(spark, data_dir)).entries.read())


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current result per runner and race after upserting a stream with duplicates and revisions."""
    job = replay(
        lambda output: CurrentResultsJob(spark, output),
        _build_results_feed(spark, data_dir),
    )
    return pack_entries(
        job.results.read().selectExpr(
            *distinct(ENTRY_KEY, ["entry_id", "times_seen"], ENTRY_TYPES)
        )
    )


def stream_trainer_record(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Return each trainer's start count and top-3 rate, updated incrementally for the next day's cards."""
    results_feed = _build_results_feed(spark, data_dir)
    job = replay(
        lambda output: TrainerRecordsJob(spark, output),
        results_feed,
        state_partitions=state_partitions,
    )
    return job.records.read()


def stream_previous_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's previous start, regardless of arrival order."""
    return (
        replay(
            lambda output: PreviousStartsJob(spark, output),
            _build_results_feed(spark, data_dir),
        )
        .links.read()
        .drop(*PREVIOUS_START_KEY)
    )


def stream_model_monitor(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Compute each model's accuracy and Matthews correlation over four-week sliding windows."""
    scores_feed = ReplayFeed(
        read_scores(spark, data_dir), "scored_entries", arrival="scored_at"
    )
    return replay(
        lambda output: ModelMonitorJob(spark, output),
        scores_feed,
        state_partitions=state_partitions,
    ).metrics.read()


def stream_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features for the latest card of each race."""
    history = IndexedHistory.build(leak_free_history(spark, data_dir))
    job = replay(
        lambda output: CardFeaturesJob(spark, output, history),
        _build_cards_feed(spark, data_dir),
    )
    return pack_features(job.features.read())


def stream_card_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each card runner against the results loaded within two weeks of its card."""
    job = replay(
        lambda output: CardSettlementJob(spark, output),
        _build_cards_feed(spark, data_dir),
        _build_results_feed(spark, data_dir),
    )
    return job.settled.read()


def stream_card_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved model's prediction log for all card runners, with their pick rank in each race."""
    history = leak_free_history(spark, data_dir)
    model_path = save_model(
        spark,
        fit_classifier(stored_training_table(history)),
        create_scratch_folder(spark, "model"),
    )
    indexed_history = IndexedHistory.build(history)
    cards_feed = _build_cards_feed(spark, data_dir, arrival="card_id")
    job = replay(
        lambda output: CardScoringJob(spark, output, indexed_history, model_path),
        cards_feed,
    )
    runner_columns = (
        "card_row_id",
        "card_id",
        *RACE_KEY,
        "program_number",
        "horse_name",
        "rank_in_odds",
        "trainer_win_pct",
    )
    return job.predictions.read().select(
        *runner_columns, "probability", "target_prediction", "pick_rank"
    )


def _build_results_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed(
        ensure_min_partitions(read_entries(spark, data_dir), "entry_id"),
        "race_entries",
        arrival="loaded_at",
    )


def _build_cards_feed(
    spark: SparkSession, data_dir: str, arrival: str = "received_at"
) -> ReplayFeed:
    return ReplayFeed(read_table(spark, data_dir, "race_cards"), "race_cards", arrival)
