"""Track and surface statistics: pace bias, par times and daily track variants."""

from pyspark.sql import DataFrame

from formline.functions.expressions import array_of, aliased_columns
from formline.functions.racing import TOP3, WON
from formline.operators.skew import find_hot_keys
from formline.operators.windows import with_window_aggregates
from formline.plans.enrichment import with_time_measures
from formline.plans.lookups import get_latest_entries, get_latest_races
from formline.schema import MEETING_KEY, RACE_KEY

_PAR_GROUP_KEY = ("track_code", "course_surface", "distance", "distance_unit")


def compute_pace_bias(entries_df: DataFrame) -> DataFrame:
    """Aggregate race outcomes by track, surface, point of call and position group (leader, 2nd-3rd, the rest)."""
    calls_expr = array_of(
        f"struct({call}L AS call_number, point_of_call_{call}_position AS position, "
        f"point_of_call_{call}_lengths AS behind)"
        for call in range(1, 6)
    )
    positions_df = get_latest_entries(entries_df).selectExpr(
        "track_code",
        "course_surface",
        "official_final_position",
        f"inline({calls_expr})",
    )
    group_expr = "CASE WHEN position = 1 THEN 'lead' WHEN position <= 3 THEN 'close' ELSE 'back' END"
    outcome_cols = aliased_columns(
        runners="count(*)",
        win_rate=f"avg(int({WON}))",
        top3_rate=f"avg(int({TOP3}))",
        mean_lengths_behind="avg(behind)",
    )
    valid_positions_df = positions_df.filter("position >= 1")
    return valid_positions_df.groupBy(
        "track_code",
        "course_surface",
        "call_number",
        *aliased_columns(position_group=group_expr),
    ).agg(*outcome_cols)


def compute_par_times(entries_df: DataFrame) -> DataFrame:
    """Return each race's chart par time, falling back to the median winning time for its track, surface and distance.

    The exact median is selected by rank, which avoids holding a group's times in memory.
    """
    hot_keys = find_hot_keys(entries_df, _PAR_GROUP_KEY)
    order_cols = ("win_time", "entry_id")
    ranked_df = with_window_aggregates(
        get_latest_races(entries_df),
        _PAR_GROUP_KEY,
        order_cols,
        running={"nth": "if(win_time > 0, 1, 0)"},
        totals={"timed_races": "count_if(win_time > 0)"},
        hot=hot_keys,
    )
    median_expr = (
        "avg(if(win_time > 0 AND abs(2 * nth - timed_races - 1) <= 1, win_time, NULL))"
    )
    return with_window_aggregates(
        ranked_df,
        _PAR_GROUP_KEY,
        order_cols,
        totals={"median_win_time": median_expr},
        hot=hot_keys,
    ).selectExpr(
        *RACE_KEY,
        "timed_races",
        "median_win_time",
        "if(par_time != 0, par_time, median_win_time) AS par_used",
        "CASE WHEN par_time != 0 THEN 'chart' WHEN timed_races > 0 THEN 'estimated' ELSE 'none' END AS par_source",
    )


def compute_daily_variant(entries_df: DataFrame) -> DataFrame:
    """Adjust each winning time by the mean deviation from par of the meeting's other races on the same surface."""
    partition_cols = (*MEETING_KEY, "course_surface")
    timed_races_df = with_time_measures(
        get_latest_races(entries_df).filter("win_time > 0 AND par_time > 0")
    )
    agg_exprs = {"races": "count(*)", "total": "sum(race_speed_vs_par)"}
    variant_expr = "try_divide(total - race_speed_vs_par, races - 1)"
    return with_window_aggregates(
        timed_races_df,
        partition_cols,
        ["race_number"],
        totals=agg_exprs,
        hot=find_hot_keys(entries_df, partition_cols),
    ).selectExpr(
        *RACE_KEY,
        "course_surface",
        "race_speed_vs_par",
        "races - 1 AS peers",
        f"{variant_expr} AS variant",
        f"win_time - {variant_expr} AS adjusted_win_time",
    )
