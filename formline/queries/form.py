"""Form analysis queries for trainers, horses, races, tracks and the betting market."""

from pyspark.sql import DataFrame, SparkSession

from formline.plans import form, network, tracks, trainers
from formline.sources.tables import read_entries


def trainer_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trainer's rolling top-3 rate over the 30 and 365 days before each of their race days."""
    return trainers.compute_recent_form(
        trainers.with_trainer_name(read_entries(spark, data_dir))
    )


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten trainers, jockeys and owners per track and year."""
    return form.rank_season_leaders(read_entries(spark, data_dir))


def horse_career_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's prior career statistics, even if its previous-start pointer does not resolve."""
    return form.compute_career_form(read_entries(spark, data_dir))


def key_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each race by its runners' results in their next starts."""
    return form.rate_key_races(read_entries(spark, data_dir))


def odds_rank_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates and betting returns by odds rank and field size."""
    return form.compute_odds_rank_returns(read_entries(spark, data_dir))


def layoff_and_switch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by days of rest and by surface or trainer changes since the previous start."""
    return form.compute_layoff_outcomes(read_entries(spark, data_dir))


def approx_distinct_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of horses, trainers, jockeys and owners, by track and season and overall."""
    return form.estimate_distinct_participants(read_entries(spark, data_dir))


def approx_rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each speed rating's percentile within its surface and race type, for comparison across groups."""
    return form.compute_rating_percentiles(read_entries(spark, data_dir))


def pace_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias towards front runners or closers by track, surface and point of call."""
    return tracks.compute_pace_bias(read_entries(spark, data_dir))


def par_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a par time for each race, imputed from comparable races when missing from the chart."""
    return tracks.compute_par_times(read_entries(spark, data_dir))


def daily_track_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily track variant (how slow each surface ran) and adjust winning times for it."""
    return tracks.compute_daily_variant(read_entries(spark, data_dir))


def start_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the depth and root of each runner's chain of previous starts."""
    return network.trace_start_chains(read_entries(spark, data_dir))


def rival_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's connected components of horses linked by shared races, within which form is comparable."""
    return network.find_rival_groups(read_entries(spark, data_dir))


def horse_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate horses in lengths from their beaten margins, adjusted for field strength."""
    return network.compute_strength_ratings(read_entries(spark, data_dir))
