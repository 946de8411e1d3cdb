"""Streaming jobs that process incoming race cards."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from formline.functions.expressions import with_expressions
from formline.functions.racing import HAS_ENTRY_KEY, HAS_RACE_KEY, label
from formline.models.classifier import Classifier, with_pick_rank
from formline.operators.joins import lookup_join, prefilter_by_keys
from formline.operators.skew import HotKeys, find_hot_keys
from formline.operators.windows import with_window_aggregates
from formline.plans.features import CARD_ID_COLUMNS, build_card_features
from formline.plans.template import STANDARD_TEMPLATE, FeatureTemplate
from formline.plans.trainers import sum_by_day, get_trainer_starts, with_trainer_name
from formline.plans.validation import get_valid_rows, validate_cards, get_rejected_rows
from formline.schema import CARD_RACE_KEY, ENTRY_KEY, RACE_KEY
from formline.sources.scratch import materialize, create_scratch_folder
from formline.sources.stored import StoredTable
from formline.streaming.job import StreamJob
from formline.streaming.tables import (
    ChangeLog,
    IndexedTable,
    make_latest_batch_resolver,
)


@dataclass(frozen=True)
class IndexedHistory:
    """Prepared history indexed under `path`, so a small batch of cards reads only the relevant horses and trainers."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, history: DataFrame, path: str | None = None) -> "IndexedHistory":
        """Index the output of `prepare_history`, using scratch storage unless a path is given."""
        indexed = cls(
            history.sparkSession,
            path or create_scratch_folder(history.sparkSession, "indexed-history"),
        )
        indexed._starts.replace(history)
        indexed._trainer_days.replace(sum_by_day(get_trainer_starts(history)))
        return indexed

    def card_features(
        self, cards_df: DataFrame, template: FeatureTemplate = STANDARD_TEMPLATE
    ) -> DataFrame:
        """Build features for typed card rows. Equivalent to `build_card_features` on the full history."""
        starts_df = self._starts.near(
            cards_df, "last_pp_race_date" if template.lags <= 1 else None
        )
        return build_card_features(
            cards_df,
            starts_df,
            template,
            self._trainer_days.near(with_trainer_name(cards_df)),
        )

    @property
    def _starts(self) -> IndexedTable:
        return IndexedTable(
            StoredTable(self.spark, f"{self.path}/starts"), "race_date", ["horse_name"]
        )

    @property
    def _trainer_days(self) -> IndexedTable:
        return IndexedTable(
            StoredTable(self.spark, f"{self.path}/trainer_days"),
            None,
            ["trainer_full_name"],
        )


class _CardJob(StreamJob):
    """Base class for jobs that cast and validate incoming CSV cards and build features from a static history."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: IndexedHistory,
        template: FeatureTemplate = STANDARD_TEMPLATE,
    ):
        super().__init__(spark, output)
        self.history = history
        self.template = template
        self.quarantine = self.table("quarantine")

    def transform(self, cards_df: DataFrame) -> DataFrame:
        return validate_cards(cards_df)

    def model_inputs(self, cards_df: DataFrame) -> DataFrame:
        """Build the model features for typed card rows."""
        return self.history.card_features(cards_df, self.template)


class CardFeaturesJob(_CardJob):
    """Maintains the features for the latest card of each race. A newer card replaces all rows for that race.

    Superseded cards are retained, because a card that arrives in parts may later turn out to be the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: IndexedHistory,
        template: FeatureTemplate = STANDARD_TEMPLATE,
    ):
        super().__init__(spark, output, history, template)
        self.features = ChangeLog(
            self.table("features"),
            make_latest_batch_resolver(RACE_KEY, ["card_row_id"]),
        )
        self._received = IndexedTable(self.table("cards"), "race_date", RACE_KEY[1:])

    def store(self, batch_df: DataFrame, batch: int) -> None:
        valid_df = get_valid_rows(batch_df).filter(HAS_RACE_KEY)
        self.quarantine.append(get_rejected_rows(batch_df), batch)
        self._received.append(valid_df, batch)

        candidates_df = self._received.near(valid_df, "race_date")
        hot_keys = find_hot_keys(candidates_df, RACE_KEY)
        race_keys_df = valid_df.select(*RACE_KEY).distinct()
        versions_df = lookup_join(
            candidates_df,
            race_keys_df,
            RACE_KEY,
            "semi",
            spread_by=["card_row_id"],
            hot=hot_keys,
        )
        aggregates = {"newest": "max(struct(received_at, card_id))"}
        windowed_df = with_window_aggregates(
            versions_df, RACE_KEY, ["card_row_id"], totals=aggregates, hot=hot_keys
        )
        latest_df = materialize(
            windowed_df.filter("card_id = newest.card_id").drop("newest"),
            "current-cards",
        )
        self.features.upsert(self.model_inputs(latest_df).drop("target"), batch)


class CardScoringJob(_CardJob):
    """Logs a saved model's prediction for each runner on a card. All rows of a card must arrive in the same batch."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: IndexedHistory,
        model_path: str,
        template: FeatureTemplate = STANDARD_TEMPLATE,
    ):
        super().__init__(spark, output, history, template)
        self.classifier = Classifier.load(spark, model_path)
        self.predictions = self.table("predictions")

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.quarantine.append(get_rejected_rows(batch_df), batch)
        scored_df = self.classifier.score(self.model_inputs(get_valid_rows(batch_df)))
        predictions_df = scored_df.select(
            *CARD_ID_COLUMNS, *self.template.horse, "probability", "target_prediction"
        )
        ranked_df = with_pick_rank(
            materialize(predictions_df, "card-scores"),
            "probability",
            CARD_RACE_KEY,
            "card_row_id",
        )
        self.predictions.append(ranked_df, batch)


class CardSettlementJob(StreamJob):
    """Joins each card row to that runner's results loaded within `days` after the card was received.

    Start the job with the cards stream and the entries stream. Either side may arrive first: a joined row
    is written in the batch that contains the later side.
    """

    def __init__(self, spark: SparkSession, output: str, days: int = 14):
        super().__init__(spark, output)
        self.days = days
        self.settled = self.table("settled")
        self._seen = IndexedTable(self.table("seen"), "race_date", ["horse_name"])

    def transform(self, cards_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        valid_cards_df = get_valid_rows(validate_cards(cards_df)).selectExpr(
            *ENTRY_KEY,
            "struct(card_row_id, card_id, received_at, dollar_odds AS card_odds) AS card",
        )
        results_df = entries_df.selectExpr(
            *ENTRY_KEY,
            "struct(entry_id, loaded_at, dollar_odds AS final_odds, official_final_position) AS result",
        )
        return valid_cards_df.unionByName(results_df, allowMissingColumns=True).filter(
            HAS_ENTRY_KEY
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self._seen.append(with_expressions(batch_df, batch=f"{batch}L"), batch)
        state_df = materialize(
            prefilter_by_keys(
                self._seen.near(batch_df, "race_date"),
                ENTRY_KEY,
                batch_df.select(*ENTRY_KEY),
            ),
            "seen",
        )
        hot_keys = find_hot_keys(state_df, ENTRY_KEY)
        prior_state_df = state_df.filter(f"batch < {batch}")
        self.settled.append(
            self._pairs(batch_df, state_df, hot_keys).union(
                self._pairs(prior_state_df, batch_df, hot_keys)
            ),
            batch,
        )

    def _pairs(
        self, card_events_df: DataFrame, result_events_df: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        cards_df = card_events_df.filter("card IS NOT NULL").select(
            *ENTRY_KEY, "card.*"
        )
        results_df = result_events_df.filter("result IS NOT NULL").select(
            *ENTRY_KEY, "result.*"
        )
        within_interval = f"unix_micros(loaded_at) - unix_micros(received_at) BETWEEN 0 AND {self.days * 86_400_000_000}L"
        joined_df = with_expressions(
            lookup_join(results_df, cards_df, ENTRY_KEY, "inner", hot=hot_keys).filter(
                within_interval
            ),
            target=label("place"),
        )
        outcome_columns = (
            "card_odds",
            "final_odds",
            "official_final_position",
            "target",
        )
        return joined_df.select(
            "card_row_id", "entry_id", "card_id", *ENTRY_KEY, *outcome_columns
        )
