"""Feature engineering queries: derived columns, lookups and training tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from formline.functions.expressions import struct_of, utc_date
from formline.functions.racing import HAS_RACE_KEY
from formline.operators.skew import find_hot_keys
from formline.plans import incremental, labels, profiles, splits, trainers
from formline.plans.enrichment import (
    PRE_RACE_FEATURES,
    RATING_MEASURES,
    TIME_MEASURES,
    enrich_entries,
    with_pre_race_features,
    with_race_features,
)
from formline.plans.features import (
    build_training_table,
    build_entry_features,
    pack_features,
    prepare_history,
)
from formline.plans.lookups import (
    OPPONENT_COLUMNS,
    collect_field_arrays,
    with_opponents,
    with_previous_starts,
)
from formline.plans.template import (
    OPPONENT_PREVIOUS_START_FEATURES,
    PREVIOUS_START_FEATURES,
    FeatureTemplate,
    distinct,
)
from formline.queries.dataset import (
    leak_free_history,
    resolve_output_folder,
    stored_training_table,
)
from formline.schema import ENTRY_KEY, RACE_KEY
from formline.sources.scratch import create_scratch_folder
from formline.sources.tables import read_entries


def pre_race_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-race features: distance, field size, odds rank, days of rest and trainer."""
    return with_pre_race_features(read_entries(spark, data_dir)).select(
        "entry_id", *ENTRY_KEY, *PRE_RACE_FEATURES
    )


def result_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each runner's time and speed rating with par, the winner and the rest of the field."""
    enriched_entries = with_race_features(read_entries(spark, data_dir))
    return enriched_entries.select(
        "entry_id", *ENTRY_KEY, *TIME_MEASURES, *RATING_MEASURES
    )


def trainer_running_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trainer's running top-3 count, starts and rate for each entry, including its own result."""
    trainer_stats = trainers.with_running_record(
        trainers.with_trainer_name(read_entries(spark, data_dir))
    )
    return trainer_stats.select(
        "entry_id", "trainer_full_name", *trainers.RUNNING_RECORD_COLUMNS
    )


def trainer_prior_days_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's trainer rate from prior days only, which avoids label leakage and matches card scoring."""
    trainer_rates = trainers.with_prior_rate(
        trainers.with_trainer_name(read_entries(spark, data_dir))
    )
    return trainer_rates.select(
        "entry_id", "trainer_full_name", "prior_starts", "prior_top3", "trainer_win_pct"
    )


def trainer_rate_asof(
    spark: SparkSession, data_dir: str, cutoff: str | None = None
) -> DataFrame:
    """Compute each trainer's start count and top-3 rate before `cutoff`, which defaults to the latest race date."""
    entries = trainers.with_trainer_name(read_entries(spark, data_dir))
    return trainers.compute_rates_as_of(
        entries, cutoff or entries.agg(F.max("race_date")).first()[0]
    )


def enriched_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the full enriched history and return its 16 derived columns with the entry keys."""
    history = incremental.history_table(
        spark, f"{resolve_output_folder(spark, output)}/enriched_history"
    )
    incremental.store_enriched_history(history, read_entries(spark, data_dir))
    derived_columns = (
        *PRE_RACE_FEATURES,
        *trainers.RUNNING_RECORD_COLUMNS,
        *TIME_MEASURES,
        *RATING_MEASURES,
    )
    return history.read().select("entry_id", *ENTRY_KEY, *derived_columns)


def refresh_enriched_history(
    spark: SparkSession, data_dir: str, stored_on: str = "2024-05-01"
) -> DataFrame:
    """Merge loads from `stored_on` onwards into the enriched history, marking rows inserted, updated or unchanged."""
    entries = read_entries(spark, data_dir)
    is_initial_load = expr(utc_date("loaded_at")) < stored_on
    history = incremental.history_table(spark, create_scratch_folder(spark, "enriched"))
    incremental.store_enriched_history(history, entries.filter(is_initial_load))

    tracked_columns = (
        "field_size",
        "rank_in_odds",
        *trainers.RUNNING_RECORD_COLUMNS,
        "field_avg_speed_rating",
        "speed_rating_winner",
    )
    previous_values = history.read().selectExpr(
        "entry_id", f"{struct_of(tracked_columns)} AS before"
    )
    incremental.refresh_enriched_history(history, entries.filter(~is_initial_load))
    action_expr = f"if(before IS NULL, 'inserted', if(before = {struct_of(tracked_columns)}, 'unchanged', 'updated'))"
    return (
        history.read()
        .join(previous_values, "entry_id", "left")
        .selectExpr("entry_id", f"{action_expr} AS action", *tracked_columns)
    )


def previous_start_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each runner to the conditions and results of the previous start referenced by its pointer."""
    lookup_columns = distinct(
        ENTRY_KEY,
        PREVIOUS_START_FEATURES,
        ["class_rating", "runup_distance", "rail_distance", "sealed"],
    )
    entries = read_entries(spark, data_dir)
    joined = with_previous_starts(
        entries, enrich_entries(entries, wanted=lookup_columns), lookup_columns
    )
    return joined.selectExpr(
        "entry_id", *(f"recent_0_{column}" for column in lookup_columns)
    )


def field_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each race's runners into eight parallel arrays ordered by odds."""
    return collect_field_arrays(
        enrich_entries(read_entries(spark, data_dir), wanted=OPPONENT_COLUMNS)
    )


def top_opponents(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Return each runner's top opponents by odds, with their pre-race features and previous-start pointers."""
    entries = read_entries(spark, data_dir)
    runners = enrich_entries(entries, wanted=OPPONENT_COLUMNS).filter(HAS_RACE_KEY)
    runners_with_opponents = with_opponents(
        runners, OPPONENT_COLUMNS, count, hot=find_hot_keys(entries, RACE_KEY)
    )
    return runners_with_opponents.selectExpr(
        "entry_id",
        *ENTRY_KEY,
        *FeatureTemplate(opponents=count).per_opponent(OPPONENT_COLUMNS),
    )


def opponent_previous_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous-start features of each runner's top four opponents."""
    lag_features = (*OPPONENT_PREVIOUS_START_FEATURES, "class_rating")
    template = FeatureTemplate(
        previous_start=(),
        opponent=("horse_name",),
        opponent_previous_start=lag_features,
    )
    features = build_entry_features(
        prepare_history(read_entries(spark, data_dir), template=template), template
    )
    return features.selectExpr(
        "entry_id",
        *template.per_opponent(["horse_name", *template.per_lag(lag_features)]),
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split races chronologically into train, validation and eval sets (90/5/5)."""
    return splits.assign_race_ordinals(read_entries(spark, data_dir))


def finish_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's win, show and place labels, and the split of its race."""
    labelled = labels.with_labels(splits.with_split(read_entries(spark, data_dir)))
    return labelled.select(
        "entry_id", *ENTRY_KEY, "target_win", "target_show", "target_place", "split"
    )


def training_table(
    spark: SparkSession,
    data_dir: str,
    target_type: str = "place",
    output: str | None = None,
) -> DataFrame:
    """Build the training table using running trainer rates: 95 features, their null flags, the label and the split."""
    return _build_packed_training_table(
        prepare_history(read_entries(spark, data_dir)), target_type, output
    )


def point_in_time_training_table(
    spark: SparkSession,
    data_dir: str,
    target_type: str = "place",
    output: str | None = None,
) -> DataFrame:
    """Build the training table using trainer rates from prior days only, to avoid label leakage."""
    return _build_packed_training_table(
        leak_free_history(spark, data_dir), target_type, output
    )


def three_lag_features(
    spark: SparkSession, data_dir: str, lags: int = 3, opponents: int = 4
) -> DataFrame:
    """Build features without imputation, by default over three previous starts of each runner and four opponents."""
    template = FeatureTemplate(lags, opponents)
    features = build_entry_features(
        prepare_history(read_entries(spark, data_dir), template=template), template
    )
    return pack_features(
        features.drop("program_number", "official_final_position"), template
    )


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's role and how often it is null in each split, before and after imputation."""
    return profiles.null_profile(
        build_training_table(prepare_history(read_entries(spark, data_dir)))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each numeric feature per split to detect outliers and drift."""
    return profiles.feature_quantiles(
        build_training_table(prepare_history(read_entries(spark, data_dir)))
    )


def trainer_rate_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage in the running trainer rate, grouped by trainer experience."""
    return profiles.trainer_rate_leak(read_entries(spark, data_dir))


def _build_packed_training_table(
    history: DataFrame, target_type: str, output: str | None
) -> DataFrame:
    rows = stored_training_table(history, target_type, output, compact=False).rows
    return pack_features(rows.drop("program_number", "official_final_position"))
