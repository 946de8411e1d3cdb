"""Form analysis: historical statistics on horses, trainers, jockeys, owners and the betting market."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, grouping_id, lit

from formline.functions.expressions import with_expressions, aliased_columns
from formline.functions.racing import HAS_RACE_KEY, SEASON, TOP3, TRAINER, WON
from formline.operators.joins import lookup_join
from formline.operators.skew import find_hot_keys
from formline.operators.windows import top_n_per_group, with_window_aggregates
from formline.plans.enrichment import with_pre_race_features
from formline.plans.lookups import get_latest_entries, with_previous_starts
from formline.plans.trainers import with_trainer_name
from formline.schema import ENTRY_KEY, PREVIOUS_START_KEY, RACE_KEY
from formline.sources.scratch import materialize

PERSON_COLUMNS_BY_ROLE = {
    "trainer": TRAINER,
    "jockey": "jockey_full_name",
    "owner": "owner_full_name",
}

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def rank_season_leaders(entries: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top trainers, jockeys and owners per season and track by wins, then top-3 finishes, then fewest starts."""
    group_key = ("role", "season", "track_code")
    latest_entries = with_expressions(get_latest_entries(entries), season=SEASON)
    person_stats = (
        latest_entries.unpivot(
            ["season", "track_code", "official_final_position"],
            aliased_columns(**PERSON_COLUMNS_BY_ROLE),
            "role",
            "name",
        )
        .filter("name IS NOT NULL")
        .groupBy(*group_key, "name")
        .agg(
            *aliased_columns(
                starts="count(*)", wins=f"count_if({WON})", top3=f"count_if({TOP3})"
            )
        )
    )
    leaders = top_n_per_group(
        person_stats,
        group_key,
        "wins DESC, top3 DESC, starts, name",
        top_n,
        position="standing",
    )
    return leaders.selectExpr(
        *group_key,
        "standing",
        "name",
        "starts",
        "wins",
        "top3",
        "top3 / starts AS top3_rate",
    )


def compute_career_form(entries: DataFrame) -> DataFrame:
    """For each entry, aggregate the horse's starts on prior days, matching on horse name rather than previous-start key.

    The career window has one row per day, so the date range bounds its size even for a placeholder name.
    """
    horse_day_key = ("horse_name", "race_date")
    hot = find_hot_keys(entries, horse_day_key)
    latest_entries = get_latest_entries(entries)
    numbered = with_window_aggregates(
        latest_entries,
        horse_day_key,
        RACE_KEY[1:],
        running={"nth": "1"},
        totals={"that_day": "count(*)"},
        hot=hot,
    )
    daily_stats = numbered.groupBy(*horse_day_key).agg(
        *aliased_columns(
            starts="count(*)",
            wins=f"count_if({WON})",
            top3=f"count_if({TOP3})",
            best="max(speed_rating)",
            ratings="sort_array(collect_list(if(nth > that_day - 3, struct(nth, speed_rating), NULL))).speed_rating",
        )
    )

    def build_prior_window(preceding_rows: str) -> str:
        return f"OVER (PARTITION BY horse_name ORDER BY race_date ROWS BETWEEN {preceding_rows} PRECEDING AND 1 PRECEDING)"

    career_stats = daily_stats.selectExpr(
        *horse_day_key,
        *(
            f"coalesce(sum({name}) {build_prior_window('UNBOUNDED')}, 0) AS prior_{name}"
            for name in ("starts", "wins", "top3")
        ),
        f"max(best) {build_prior_window('UNBOUNDED')} AS best_rating",
        f"array_compact(slice(reverse(flatten(collect_list(ratings) {build_prior_window('3')})), 1, 3)) AS last3",
    )
    mean_rating_expr = "try_divide(aggregate(last3, 0D, (total, rating) -> total + rating), size(last3))"
    career_stats = with_expressions(career_stats, last3_rating=mean_rating_expr).drop(
        "last3"
    )
    return lookup_join(
        latest_entries.select("entry_id", *ENTRY_KEY),
        career_stats,
        horse_day_key,
        hot=hot,
    )


def rate_key_races(entries: DataFrame) -> DataFrame:
    """Rate each race by its runners' next-start results, using a reverse lookup on the previous-start key."""
    latest_entries = get_latest_entries(entries)
    count_exprs = {
        "next_starts": "count(*)",
        "next_wins": f"count_if({WON})",
        "next_top3": f"count_if({TOP3})",
    }
    # Pre-aggregate by previous-start key so that the join is one-to-one.
    next_start_stats = (
        latest_entries.filter("last_pp_race_date < race_date")
        .groupBy(*PREVIOUS_START_KEY)
        .agg(
            *aliased_columns(
                **count_exprs,
                rated="count(speed_rating)",
                rating_sum="sum(double(speed_rating))",
            )
        )
        .withColumnsRenamed(dict(zip(PREVIOUS_START_KEY, ENTRY_KEY, strict=True)))
    )
    aggregates = aliased_columns(
        runners="count(*)",
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
        mean_rating_change="try_divide(sum(rating_sum - rated * double(speed_rating)), "
        "sum(if(speed_rating IS NULL, 0, rated)))",
    )
    return (
        latest_entries.join(next_start_stats, list(ENTRY_KEY), "left")
        .groupBy(*RACE_KEY)
        .agg(*aggregates)
    )


def compute_odds_rank_returns(entries: DataFrame) -> DataFrame:
    """Compute strike rates, implied probability and return per unit staked, by field size and odds rank."""
    implied_prob_expr = "if(dollar_odds > 0, try_divide(1, dollar_odds + 1), NULL)"
    ranked = with_pre_race_features(
        entries.filter(HAS_RACE_KEY), field_totals={"book": f"sum({implied_prob_expr})"}
    )
    aggregates = aliased_columns(
        runners="count(*)",
        win_rate=f"avg(int({WON}))",
        top3_rate=f"avg(int({TOP3}))",
        mean_market_chance=f"avg(try_divide({implied_prob_expr}, book))",
        return_per_bet=f"avg(if({WON}, dollar_odds + 1, 0))",
    )
    return (
        ranked.filter("dollar_odds > 0")
        .groupBy("field_size", "rank_in_odds")
        .agg(*aggregates)
    )


def compute_layoff_outcomes(entries: DataFrame) -> DataFrame:
    """Aggregate results by days of rest and by whether the surface or trainer changed since the previous start."""
    runners = with_trainer_name(entries)
    joined = with_previous_starts(
        runners,
        runners,
        ["race_date", "course_surface", "trainer_full_name", "speed_rating"],
    )
    layoffs = with_expressions(
        joined, rest="datediff(race_date, recent_0_race_date)"
    ).filter("rest > 0")
    group_columns = aliased_columns(
        rest_band="""CASE WHEN rest <= 14 THEN '1-14' WHEN rest <= 30 THEN '15-30' WHEN rest <= 60 THEN '31-60'
            WHEN rest <= 180 THEN '61-180' ELSE '181+' END""",
        surface_changed="course_surface != recent_0_course_surface",
        trainer_changed="trainer_full_name != recent_0_trainer_full_name",
    )
    aggregates = aliased_columns(
        starts="count(*)",
        top3_rate=f"avg(int({TOP3}))",
        mean_rating_change="avg(double(speed_rating) - recent_0_speed_rating)",
    )
    return layoffs.groupBy(*group_columns).agg(*aggregates)


def estimate_distinct_participants(entries: DataFrame) -> DataFrame:
    """Estimate distinct counts of horses and people per track and season, per track, per season and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser grouping sets.
    """
    participant_exprs = {
        "horses": "horse_name",
        **{f"{role}s": expr for role, expr in PERSON_COLUMNS_BY_ROLE.items()},
    }
    sketch_exprs = {
        role: f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {_HLL_PRECISION_BITS})"
        for role, expr in participant_exprs.items()
    }
    track_season_sketches = (
        entries.filter(HAS_RACE_KEY)
        .groupBy("track_code", *aliased_columns(season=SEASON))
        .agg(*aliased_columns(entries="count(*)", **sketch_exprs))
    )
    estimate_exprs = {
        role: f"hll_sketch_estimate(hll_union_agg({role}))"
        for role in participant_exprs
    }
    level = get(
        lit(["track_season", "track", "season", "all"]), grouping_id().cast("int")
    )
    estimates = track_season_sketches.cube("track_code", "season").agg(
        level.alias("level"), *aliased_columns(entries="sum(entries)", **estimate_exprs)
    )
    return estimates.select(
        "level", "track_code", "season", "entries", *participant_exprs
    )


def compute_rating_percentiles(entries: DataFrame) -> DataFrame:
    """Compute each speed rating's percentile (the fraction at or below it) within its surface and race type.

    Ratings are integers, so a histogram is both exact and smaller than a quantile sketch.
    """
    group_key = ("course_surface", "race_type")
    rating_key = (*group_key, "speed_rating")
    histogram = (
        entries.filter("speed_rating IS NOT NULL")
        .groupBy(*rating_key)
        .agg(*aliased_columns(n="count(*)"))
    )
    cumulative = with_window_aggregates(
        materialize(histogram, "ratings"),
        group_key,
        ["speed_rating"],
        running={"reached": "n"},
        totals={"rated": "sum(n)"},
    )
    percentiles = cumulative.selectExpr(*rating_key, "reached / rated AS percentile")
    return lookup_join(
        entries.select("entry_id", *rating_key),
        percentiles,
        rating_key,
        match_nulls=True,
    )
