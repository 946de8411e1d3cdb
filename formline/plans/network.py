"""Graph analysis of the race history: previous-start chains, rival groups and iterative strength ratings."""

from pyspark.sql import DataFrame

from formline.functions.expressions import with_expressions, aliased_columns
from formline.functions.racing import HAS_ENTRY_KEY, IS_DEBUT, SEASON
from formline.operators.graph import connected_components, resolve_link_chains
from formline.operators.joins import repeated_lookup
from formline.operators.skew import find_hot_keys
from formline.operators.windows import with_window_aggregates
from formline.plans.lookups import get_latest_entries, with_previous_starts
from formline.schema import RACE_KEY
from formline.sources.scratch import materialize

# Number of rating iterations to run in one query before materializing the ratings to truncate their lineage.
_CHECKPOINT_INTERVAL = 5


def trace_start_chains(entries_df: DataFrame) -> DataFrame:
    """Follow each entry's pointers through strictly earlier starts to the earliest one reachable in the history."""
    links_df = with_previous_starts(entries_df, entries_df, ["entry_id"]).selectExpr(
        "entry_id AS id",
        "if(last_pp_race_date < race_date, recent_0_entry_id, NULL) AS next",
        f"struct(entry_id AS root_entry_id, race_date AS root_race_date, {IS_DEBUT} AS reaches_debut) AS root",
        "horse_name",
        "race_date",
    )
    chains_df = resolve_link_chains(links_df, locality=["horse_name", "race_date"])
    return chains_df.selectExpr("id AS entry_id", "horse_name", "depth", "root.*")


def find_rival_groups(entries_df: DataFrame) -> DataFrame:
    """Find the connected components of horses linked by shared races within each season.

    The graph is bipartite (horses and races), so a race needs one edge per runner rather than one per pair.
    """
    edges_df = entries_df.filter(HAS_ENTRY_KEY).selectExpr(
        f"concat_ws(' ', 'horse', {SEASON}, horse_name) AS node",
        "concat_ws(' ', 'race', race_date, race_number, track_code) AS neighbour",
    )
    horses_df = (
        connected_components(edges_df)
        .filter("startswith(node, 'horse')")
        .selectExpr("split(node, ' ', 3) AS parts", "component")
        .selectExpr("bigint(parts[1]) AS season", "parts[2] AS horse_name", "component")
    )
    agg_exprs = {"group_name": "min(horse_name)", "group_size": "count(*)"}
    return with_window_aggregates(
        materialize(horses_df, "rivals"),
        ["component"],
        ["horse_name"],
        totals=agg_exprs,
    ).drop("component")


def compute_strength_ratings(
    entries_df: DataFrame, num_iterations: int = 20, initial_rating: float = 100.0
) -> DataFrame:
    """Rate horses in lengths by alternately updating race levels from ratings and ratings from race levels.

    A race's level is the rating needed to win it. Each horse also gets one pseudo-observation at
    `initial_rating`, which anchors the scale and regularizes ratings for horses with few starts.
    """
    horse_key, race_key = ["horse_name"], ["race_id"]
    runs_df = with_expressions(
        get_latest_entries(entries_df), behind="point_of_call_final_lengths"
    ).filter("behind >= 0")
    # Use a numeric surrogate key for the race to reduce the size of later shuffles.
    race_id_agg = {"race_id": "min(entry_id)"}
    runs_df = with_window_aggregates(
        runs_df,
        RACE_KEY,
        ["entry_id"],
        totals=race_id_agg,
        hot=find_hot_keys(entries_df, RACE_KEY),
    )
    runs_df = materialize(runs_df.select(*horse_key, *race_key, "behind"), "runs")
    ratings_df = runs_df.groupBy(*horse_key).agg(
        *aliased_columns(starts="count(*)", rating=f"{initial_rating}D")
    )
    level_cols = aliased_columns(level="avg(rating + behind)")
    rating_cols = aliased_columns(
        starts="count(*)",
        rating=f"({initial_rating}D + sum(level - behind)) / (count(*) + 1)",
    )
    with repeated_lookup(runs_df, horse_key, race_key) as join_ratings, repeated_lookup(
        runs_df, race_key, horse_key
    ) as join_levels:
        for iteration in range(1, num_iterations + 1):
            levels_df = join_ratings(ratings_df).groupBy(*race_key).agg(*level_cols)
            ratings_df = join_levels(levels_df).groupBy(*horse_key).agg(*rating_cols)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == num_iterations:
                ratings_df = materialize(ratings_df, "ratings")
    return ratings_df
