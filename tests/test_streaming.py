"""Tests for streaming jobs with out-of-order data and failures between writes within a micro-batch."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formline.plans.features import prepare_history
from formline.plans.template import FeatureTemplate
from formline.sources.chart_folder import stream_chart_folder
from formline.sources.stored import StoredTable
from formline.sources.tables import stream_table
from formline.streaming.cards import CardFeaturesJob, CardSettlementJob, IndexedHistory
from formline.streaming.job import StreamJob
from formline.streaming.replay import ReplayFeed, replay
from formline.streaming.results import (
    ChartIngestJob,
    CurrentResultsJob,
    PreviousStartsJob,
    TrainerRecordsJob,
)
from formline.streaming.tables import IndexedTable
from tests.support import NOON, make_arrow_table, make_dataframe, get_physical_plan

RUN = {
    "race_date": date(2024, 1, 1),
    "track_code": "AA",
    "race_number": 1,
    "horse_name": "Alder",
    "trainer_first_name": "Ann",
    "trainer_last_name": "Lee",
}
NEXT_RUN = RUN | {
    "race_date": date(2024, 3, 1),
    "last_pp_race_date": date(2024, 1, 1),
    "last_pp_track_code": "AA",
    "last_pp_race_number": 1,
}
RAW_RUN = {name: str(value) for name, value in RUN.items()}


def feed(job: StreamJob, batch_id: int, *input_dfs) -> None:
    job.handle(job.transform(*input_dfs), batch_id)


@pytest.mark.parametrize(
    ("job_type", "table", "count"),
    [
        (CurrentResultsJob, "results", "times_seen"),
        (TrainerRecordsJob, "records", "starts"),
    ],
)
def test_crash_between_write_and_checkpoint_does_not_double_count(
    spark, tmp_path, job_type, table, count
):
    class CrashingJob(job_type):
        def store(self, df, batch_id):
            super().store(df, batch_id)
            raise RuntimeError("power cut")

    def ingest_entry(job: StreamJob, entry_id: int) -> None:
        pq.write_table(
            make_arrow_table("race_entries", [RUN | {"entry_id": entry_id}]),
            input_dir / f"{entry_id}.parquet",
        )
        job.start(
            stream_table(spark, str(input_dir), "race_entries"), available_now=True
        ).awaitTermination()

    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest_entry(CrashingJob(spark, output_dir), entry_id=1)
    restarted_job = job_type(spark, output_dir)
    ingest_entry(restarted_job, entry_id=2)
    assert getattr(restarted_job, table).read().select(count).collect() == [(2,)]


def test_start_fails_when_tables_exist_without_checkpoint(spark, tmp_path):
    job = CurrentResultsJob(spark, str(tmp_path / "out"))
    feed(job, 0, make_dataframe(spark, "race_entries", [RUN]))
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        job.start(stream_table(spark, str(tmp_path), "race_entries"))


def test_replay_runs_three_micro_batches(spark):
    archive_df = make_dataframe(
        spark,
        "race_entries",
        [RUN | {"loaded_at": NOON + timedelta(days=day)} for day in range(9)],
    )
    job = replay(
        lambda output_dir: CurrentResultsJob(spark, output_dir),
        ReplayFeed(archive_df, "race_entries", arrival="loaded_at"),
    )
    assert job.results.changes.last_batch() == 2
    assert job.results.read().select("entry_id", "times_seen").collect() == [(9, 9)]


def test_late_arriving_result_does_not_overwrite_newer_result(spark, tmp_path):
    job = CurrentResultsJob(spark, str(tmp_path))
    feed(
        job,
        0,
        make_dataframe(
            spark,
            "race_entries",
            [RUN | {"entry_id": 1}, RUN | {"entry_id": 2, "horse_name": None}],
        ),
    )
    stale_row = RUN | {
        "entry_id": 3,
        "speed_rating": 80,
        "loaded_at": NOON - timedelta(days=1),
    }
    feed(job, 1, make_dataframe(spark, "race_entries", [stale_row]))
    assert job.results.read().select(
        "entry_id", "speed_rating", "times_seen"
    ).collect() == [(1, None, 2)]
    assert job.quarantine.read().select("entry_id", "reason").collect() == [
        (2, "incomplete entry key")
    ]


def test_unmatched_row_is_backfilled_by_late_previous_start_and_ignores_stale_revisions(
    spark, tmp_path
):
    job = PreviousStartsJob(spark, str(tmp_path))
    input_rows = [
        NEXT_RUN | {"entry_id": 1},
        *(
            RUN | {"entry_id": entry_id, "speed_rating": 10 * entry_id}
            for entry_id in (5, 3, 7)
        ),
    ]
    actual = []
    for batch_id, row in enumerate(input_rows):
        feed(job, batch_id, make_dataframe(spark, "race_entries", [row]))
        actual += (
            job.links.read()
            .filter("entry_id = 1")
            .select("previous_entry_id", "recent_0_speed_rating")
            .collect()
        )
    assert actual == [(None, None), (5, 50), (5, 50), (7, 70)]


def test_latest_card_replaces_race_rows_when_split_across_batches(spark, tmp_path):
    template = FeatureTemplate(lags=0, opponents=0)
    history = prepare_history(
        make_dataframe(spark, "race_entries", [RUN]), "prior_days", template
    )
    job = CardFeaturesJob(spark, str(tmp_path), IndexedHistory.build(history), template)

    def make_card_row(
        card_row_id: int, card_id: int, hour_offset: int, odds: str = "2"
    ) -> dict:
        metadata = {
            "card_row_id": card_row_id,
            "card_id": card_id,
            "received_at": NOON + timedelta(hours=hour_offset),
        }
        return RAW_RUN | metadata | {"dollar_odds": odds}

    batches = [
        [
            make_card_row(1, 1, 0),
            make_card_row(2, 2, 1),
            make_card_row(3, 3, 9, odds="SCR"),
        ],
        [make_card_row(4, 1, 2, odds="1")],
    ]
    actual = []
    for batch_id, card_rows in enumerate(batches):
        feed(job, batch_id, make_dataframe(spark, "race_cards", card_rows))
        actual.append(
            sorted(
                job.features.read()
                .select("card_row_id", "field_size", "rank_in_odds")
                .collect()
            )
        )
    assert actual == [[(2, 1, 1)], [(1, 2, 2), (4, 2, 1)]]
    assert job.quarantine.read().select("card_row_id").collect() == [(3,)]


def test_settlement_matches_in_any_arrival_order_within_inclusive_14_day_window(
    spark, tmp_path
):
    job = CardSettlementJob(spark, str(tmp_path))
    one_microsecond = timedelta(microseconds=1)
    delays = [
        timedelta(0),
        -one_microsecond,
        timedelta(days=14),
        timedelta(days=14) + one_microsecond,
    ]
    results = [
        RUN | {"entry_id": entry_id, "loaded_at": NOON + delay}
        for entry_id, delay in enumerate(delays)
    ]
    for batch_id in (0, 1, 1):
        cards_df = make_dataframe(
            spark, "race_cards", [RAW_RUN | {"card_row_id": batch_id}]
        )
        feed(
            job,
            batch_id,
            cards_df,
            make_dataframe(
                spark, "race_entries", results[2 * batch_id : 2 * batch_id + 2]
            ),
        )
    assert sorted(job.settled.read().select("card_row_id", "entry_id").collect()) == [
        (0, 0),
        (0, 2),
        (1, 0),
        (1, 2),
    ]


def test_empty_and_malformed_charts_are_quarantined_once_without_failing_stream(
    spark, tmp_path
):
    input_dir = tmp_path / "new charts"
    input_dir.mkdir()
    # The malformed XML is synthetic.
    for file_name, content in {
        "empty.xml": "",
        "cut.xml": "<C><RACE>",
        "good.xml": "<C><RACE><ENTRY/></RACE></C>",
    }.items():
        (input_dir / file_name).write_text(content)
    job = ChartIngestJob(spark, str(tmp_path / "out"), str(input_dir))
    job.start(
        stream_chart_folder(spark, str(input_dir), files_per_batch=2),
        available_now=True,
    ).awaitTermination()
    assert job.entries.last_batch() == 1
    assert job.entries.read().select("file_path").collect() == [("good.xml",)]
    assert job.quarantine.read().select("file_path").collect() == [("cut.xml",)]
    job.quarantine_empty_files()
    job.quarantine_empty_files()
    assert sorted(job.quarantine.read().select("file_path").collect()) == [
        ("cut.xml",),
        ("empty.xml",),
    ]


@pytest.mark.parametrize(
    "job_type", [CurrentResultsJob, PreviousStartsJob, TrainerRecordsJob]
)
def test_rows_written_per_batch_are_independent_of_history_size(
    spark, tmp_path, job_type
):
    def count_stored_rows(folder: Path) -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")
        )

    rows_written = []
    for history_size in (20, 200):
        output_dir = tmp_path / str(history_size)
        job, names = job_type(spark, str(output_dir)), map(str, range(history_size))
        history = [
            NEXT_RUN | {"horse_name": name, "trainer_last_name": name} for name in names
        ]
        feed(job, 0, make_dataframe(spark, "race_entries", history))
        initial_count = count_stored_rows(output_dir)
        feed(
            job,
            1,
            make_dataframe(spark, "race_entries", [history[0] | {"entry_id": 999}]),
        )
        rows_written.append(count_stored_rows(output_dir) - initial_count)
    assert rows_written[0] == rows_written[1] <= 2


def test_compaction_preserves_current_rows_and_later_batches_still_apply(
    spark, tmp_path
):
    job = CurrentResultsJob(spark, str(tmp_path))
    for batch_id in range(3):
        feed(
            job,
            batch_id,
            make_dataframe(spark, "race_entries", [RUN | {"entry_id": batch_id}]),
        )
    job.compact()
    assert job.results.changes.read().count() == 1
    for batch_id in (2, 3):
        feed(
            job,
            batch_id,
            make_dataframe(spark, "race_entries", [RUN | {"entry_id": batch_id}]),
        )
    assert job.results.read().select("entry_id", "times_seen").collect() == [(3, 4)]


def test_lookup_prunes_date_partitions_and_pushes_down_bucket_filter(spark, tmp_path):
    entries = [
        {"race_date": date(2024, 1, day), "horse_name": name}
        for day in (1, 2, 3)
        for name in ("Alder", "Birch")
    ]
    table = IndexedTable(StoredTable(spark, str(tmp_path)), "race_date", ["horse_name"])
    table.append(make_dataframe(spark, "race_entries", entries))
    candidates_df = table.near(
        make_dataframe(spark, "race_entries", [NEXT_RUN]), "last_pp_race_date"
    )
    assert candidates_df.select("entry_id").collect() == [(1,)]
    assert len(
        candidates_df.inputFiles()
    ) == 1 and "EqualTo(key_bucket" in get_physical_plan(candidates_df)


def test_state_partitions_are_configurable_without_changing_session_conf(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("race_entries", [RUN]), tmp_path / "inbox" / "1.parquet"
    )
    job = TrainerRecordsJob(spark, str(tmp_path / "out"))
    stream_df = stream_table(spark, f"{tmp_path}/inbox", "race_entries")
    job.start(stream_df, available_now=True, state_partitions=3).awaitTermination()
    assert len(list(Path(job.checkpoint, "state", "0").glob("[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
