"""Individual pipeline steps exposed as standalone queries, for debugging one stage at a time."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by

from formline.functions import parsing
from formline.functions.expressions import array_of, aliased_columns, utc_date
from formline.functions.racing import (
    DAYS_SINCE_LAST_RACE,
    DISTANCE_FURLONGS,
    HAS_RACE_KEY,
    JOCKEY,
    TRAINER,
    label,
)
from formline.operators.skew import find_hot_keys
from formline.plans import features, metrics, quality, splits, trainers
from formline.plans.enrichment import (
    enrich_entries,
    with_pre_race_features,
    with_race_features,
    with_time_measures,
)
from formline.plans.ingest import RACE_ORDER
from formline.plans.lookups import (
    OPPONENT_COLUMNS,
    build_previous_start_lookup,
    get_latest_entries,
    with_favourites,
)
from formline.plans.template import STANDARD_TEMPLATE
from formline.plans.validation import get_valid_rows, validate_entries
from formline.queries.dataset import unpack_charts, unpack_csv, read_valid_cards
from formline.schema import BLANK_COLUMNS, ENTRY_KEY, RACE_KEY
from formline.sources.chart_folder import read_chart_folder
from formline.sources.chart_xml import IS_MALFORMED_FILE, flatten_charts, parse_charts
from formline.sources.csv_files import read_card_files
from formline.sources.scratch import create_scratch_folder
from formline.sources.selector import STANDARD_SELECTOR
from formline.sources.stored import StoredTable
from formline.sources.tables import read_charts, read_entries, read_scores, read_table

_CALL_COLUMNS = [
    name for name in STANDARD_SELECTOR.columns if name.startswith("point_of_call_")
]


def xml_chart_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed flag, raw race date and race count of every `.xml` file in the folder tree."""
    charts = parse_charts(
        read_chart_folder(spark, unpack_charts(spark, data_dir)),
        STANDARD_SELECTOR.only(ENTRY_KEY),
    )
    return charts.selectExpr(
        "file_path", "malformed", "race_date", "bigint(array_size(races)) AS races"
    )


def xml_flatten_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the charts to one row per entry, with the entry key columns as strings."""
    return _extract_chart_columns(read_charts(spark, data_dir), ENTRY_KEY)


def xml_path_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the standard selector's columns for every chart entry, excluding points of call."""
    return _extract_chart_columns(
        read_charts(spark, data_dir),
        set(STANDARD_SELECTOR.columns) - set(_CALL_COLUMNS),
    )


def point_of_call_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each chart entry's points of call into a position and a lengths column per call."""
    return _extract_chart_columns(read_charts(spark, data_dir), _CALL_COLUMNS)


def chart_union(
    spark: SparkSession, data_dir: str, second_batch: str = "2024-10-01"
) -> DataFrame:
    """Union the entries of two download batches, keeping duplicates and revisions."""
    archive = read_charts(spark, data_dir)
    is_first_batch = expr(utc_date("modified_at")) < second_batch
    first_df, second_df = (
        _extract_chart_columns(archive.filter(condition), ENTRY_KEY)
        for condition in (is_first_batch, ~is_first_batch)
    )
    return first_df.unionByName(second_df)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw cards from CSV files with headers, before type casting."""
    return read_card_files(spark, unpack_csv(spark, data_dir, "race_cards")).drop(
        "received_at"
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's key and free-text columns after a CSV round trip, which must preserve them."""
    table = StoredTable(
        spark, create_scratch_folder(spark, "snapshot"), file_format="csv"
    )
    table.replace(read_table(spark, data_dir, "snapshot_rows"))
    return table.read().select(
        "row_id", *ENTRY_KEY, *BLANK_COLUMNS, "footnotes", "comment"
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert blanks to null in the snapshot columns that use a single space for a missing value."""
    cleaned_df = parsing.blank_to_null(
        read_table(spark, data_dir, "snapshot_rows"), BLANK_COLUMNS
    )
    return cleaned_df.select("row_id", *BLANK_COLUMNS)


def schema_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric and date columns of the snapshot rows whose values all cast to their declared types."""
    valid_df = get_valid_rows(
        validate_entries(read_table(spark, data_dir, "snapshot_rows"))
    )
    return valid_df.selectExpr(
        *(name for name, sql_type in valid_df.dtypes if sql_type != "string")
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the snapshot's two date columns, dropping the time part. Invalid dates become null."""
    date_exprs = {
        name: parsing.strict_cast(name, "date")
        for name in ("race_date", "last_pp_race_date")
    }
    return read_table(spark, data_dir, "snapshot_rows").select(
        "row_id", *aliased_columns(**date_exprs)
    )


def race_order_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the entries by race and then by odds, nulls first."""
    return (
        read_entries(spark, data_dir)
        .select("entry_id", *RACE_ORDER, "horse_name")
        .orderBy(*RACE_ORDER, "entry_id")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the history."""
    return quality.count_nulls(read_entries(spark, data_dir))


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's trainer and jockey full names; null if the first or last name is missing."""
    return read_entries(spark, data_dir).select(
        "entry_id", *aliased_columns(trainer_full_name=TRAINER, jockey_full_name=JOCKEY)
    )


def distance_furlongs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's distance divided by 100, regardless of its unit."""
    return read_entries(spark, data_dir).select(
        "entry_id", *aliased_columns(distance_furlongs=DISTANCE_FURLONGS)
    )


def days_since_last_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since each entry's referenced previous start, even if that start is not in the history."""
    return read_entries(spark, data_dir).select(
        "entry_id", *aliased_columns(days_since_last_race=DAYS_SINCE_LAST_RACE)
    )


def race_speed_vs_par(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning time minus the par time for each entry; null if there is no par."""
    return with_time_measures(read_entries(spark, data_dir)).select(
        "entry_id", "race_speed_vs_par"
    )


def horse_finish_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each runner's finish time, adding 0.2 seconds per length behind the winner."""
    return with_time_measures(read_entries(spark, data_dir)).select(
        "entry_id", "horse_finish_time"
    )


def horse_time_deltas(
    spark: SparkSession, data_dir: str, guard_zero_par: bool = False
) -> DataFrame:
    """Return each runner's time relative to par and to the winner."""
    times_df = with_time_measures(
        read_entries(spark, data_dir), guard_zero_par=guard_zero_par
    )
    return times_df.select("entry_id", "horse_speed_vs_par", "horse_time_vs_winner")


def field_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each entry's race."""
    return with_pre_race_features(read_entries(spark, data_dir)).select(
        "entry_id", "field_size"
    )


def odds_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's 1-based rank by odds within its race; null if the odds are missing."""
    return with_pre_race_features(read_entries(spark, data_dir)).select(
        "entry_id", "rank_in_odds"
    )


def rating_vs_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed rating of each entry's opponents, and the entry's rating relative to it."""
    features_df = with_race_features(read_entries(spark, data_dir))
    return features_df.select(
        "entry_id", "field_avg_speed_rating", "speed_rating_vs_field_avg"
    )


def rating_vs_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner's speed rating in each entry's race, and the entry's rating relative to it."""
    features_df = with_race_features(read_entries(spark, data_dir))
    return features_df.select(
        "entry_id", "speed_rating_winner", "speed_rating_vs_winner"
    )


def trainer_running_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trainer's running count of top-3 finishes up to and including each entry, minus one."""
    return _compute_running_record(spark, data_dir).select("entry_id", "trainer_wins")


def trainer_running_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trainer's running count of entries, excluding the current one."""
    return _compute_running_record(spark, data_dir).select(
        "entry_id", "trainer_entries"
    )


def trainer_running_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of `trainer_wins` to `trainer_entries`; 0 on a trainer's first start."""
    return _compute_running_record(spark, data_dir).select(
        "entry_id", "trainer_win_pct"
    )


def history_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history available to the first card: entries strictly before its race date."""
    history_df = trainers.filter_history_before(
        read_entries(spark, data_dir),
        _get_first_card_date(read_valid_cards(spark, data_dir)),
    )
    return history_df.select("entry_id", *ENTRY_KEY)


def trainer_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each card runner's trainer rate as of the day before its race; 0 for unknown trainers."""
    starts = trainers.get_trainer_starts(
        trainers.with_trainer_name(read_entries(spark, data_dir))
    )
    rates_df = features.with_card_trainer_rates(
        read_valid_cards(spark, data_dir), starts
    )
    return rates_df.select("card_row_id", "trainer_full_name", "trainer_win_pct")


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup side of the previous-start join: one result per start, keyed by the previous-start key."""
    value_columns = ("dollar_odds", "official_final_position", "speed_rating")
    return build_previous_start_lookup(
        get_latest_entries(read_entries(spark, data_dir)), value_columns, "recent_0_"
    )


def field_favourites_attach(
    spark: SparkSession, data_dir: str, favourites: int = 5
) -> DataFrame:
    """Add eight arrays describing the race's favourites to each runner with a race key, for selecting opponents."""
    runners = enrich_entries(
        read_entries(spark, data_dir), wanted=OPPONENT_COLUMNS
    ).filter(HAS_RACE_KEY)
    runners_with_favourites = with_favourites(
        runners, favourites, hot=find_hot_keys(read_entries(spark, data_dir), RACE_KEY)
    )
    return runners_with_favourites.select(
        "entry_id", *ENTRY_KEY, *(f"favourite_{name}" for name in OPPONENT_COLUMNS)
    )


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard template's 95 features, before null indicators and imputation."""
    return features.pack_features(_build_unfilled_features(spark, data_dir))


def null_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 null indicator for each of the 95 features."""
    feature_names = STANDARD_TEMPLATE.features
    return features.with_null_flags(
        _build_unfilled_features(spark, data_dir), feature_names
    ).drop(*feature_names)


def sentinel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 95 features with numeric nulls filled with -999. Missing strings stay null."""
    return features.fill_missing(
        _build_unfilled_features(spark, data_dir), STANDARD_TEMPLATE.features
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each training row's raw model inputs by role: 178 continuous and 12 categorical, sorted by column name."""
    table = features.build_training_table(
        features.prepare_history(read_entries(spark, data_dir))
    )
    roles = {
        "continuous": table.roles.continuous,
        "categorical": table.roles.categorical,
    }
    return table.rows.select(
        "entry_id",
        *aliased_columns(
            **{role: array_of(sorted(names)) for role, names in roles.items()}
        ),
    )


def finish_label(
    spark: SparkSession, data_dir: str, target_type: str = "place"
) -> DataFrame:
    """Return each entry's label for the given target type; null if the finish position is missing."""
    return read_entries(spark, data_dir).select(
        "entry_id", *aliased_columns(target=label(target_type))
    )


def distinct_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, complete race keys in chronological order."""
    return splits.get_distinct_races(read_entries(spark, data_dir)).orderBy(*RACE_KEY)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's dataset split, which is assigned per race."""
    return splits.with_split(read_entries(spark, data_dir)).select("entry_id", "split")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each model."""
    return metrics.compute_agreement_metrics(read_scores(spark, data_dir)).select(
        "model_name", "accuracy"
    )


def cohen_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's kappa for each model."""
    return metrics.compute_agreement_metrics(read_scores(spark, data_dir)).select(
        "model_name", "kappa"
    )


def matthews_corrcoef(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Matthews correlation coefficient for each model."""
    return metrics.compute_agreement_metrics(read_scores(spark, data_dir)).select(
        "model_name", "mcc"
    )


def _extract_chart_columns(files_df: DataFrame, columns: Collection[str]) -> DataFrame:
    return flatten_charts(files_df, STANDARD_SELECTOR.only(columns)).filter(
        f"NOT {IS_MALFORMED_FILE}"
    )


def _build_unfilled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = features.build_entry_features(
        features.prepare_history(read_entries(spark, data_dir))
    )
    return features_df.selectExpr("entry_id", *STANDARD_TEMPLATE.features)


def _compute_running_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return trainers.with_running_record(
        trainers.with_trainer_name(read_entries(spark, data_dir))
    )


def _get_first_card_date(cards: DataFrame) -> date:
    return (
        cards.filter("race_date IS NOT NULL")
        .agg(min_by("race_date", "card_row_id"))
        .first()[0]
    )
