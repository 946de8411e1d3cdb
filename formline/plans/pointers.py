"""Repair previous-start pointers that match no start or would cause target leakage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formline.functions.expressions import with_expressions, aliased_columns, struct_of
from formline.functions.names import normalize_name
from formline.functions.racing import HAS_ENTRY_KEY, IS_DEBUT
from formline.operators.joins import COPARTITIONED_JOIN_CONF, lookup_join
from formline.operators.settings import tuned
from formline.plans.lookups import with_previous_starts
from formline.plans.placement import Placement
from formline.schema import ENTRY_KEY, PREVIOUS_RACE_KEY, RACE_KEY
from formline.sources.scratch import materialize
from formline.sources.stored import store_table

# When several starts match, link to the one that sorts last by these columns.
_START_STRUCT = struct_of([*RACE_KEY, "entry_id", "horse_name"])

# `clue` holds a pointer's partial race key. Bit i of `pattern` is set when key column i is non-null.
_NON_NULL_BITMASK = " + ".join(
    f"{2**bit} * int({name} IS NOT NULL)" for bit, name in enumerate(PREVIOUS_RACE_KEY)
)
_LOOKUP_KEY = ("horse", "clue", "race_date")


def repair_pointers(entries_df: DataFrame, with_race_key: bool = False) -> DataFrame:
    """Return each `entry_id` with a link `status` and its resolved previous start as `previous_*` columns.

    The status is the first that applies:

    - `debut`: there is no pointer.
    - `exact`: the pointer matches a start on an earlier date.
    - `repaired`: an earlier start matches the normalized horse name and all non-null pointer columns.
    - `redirected`: the pointer's date is on or after the race date, so the horse's latest earlier start is used.
    - `unresolved`: none of the above, for example when the referenced start has not been loaded.

    `with_race_key` adds the entry's own race key.
    """
    runners_df = with_expressions(
        entries_df.select("entry_id", *ENTRY_KEY, *PREVIOUS_RACE_KEY),
        start=_START_STRUCT,
    )
    linked_df = with_previous_starts(runners_df, runners_df, ["start"])
    linked_df = with_expressions(
        linked_df, exact="if(last_pp_race_date < race_date, recent_0_start, NULL)"
    ).drop("recent_0_start")
    horse_names_df = (
        entries_df.select("horse_name")
        .distinct()
        .withColumn("horse", normalize_name(col("horse_name")))
    )
    runners_df = materialize(
        lookup_join(materialize(linked_df, "links"), horse_names_df, ["horse_name"]),
        "runners",
    )

    unmatched_df = runners_df.filter(
        f"exact IS NULL AND NOT {IS_DEBUT} AND horse IS NOT NULL AND race_date IS NOT NULL"
    )
    bitmask_expr = f"explode(if(last_pp_race_date >= race_date, array({_NON_NULL_BITMASK}, 0), array({_NON_NULL_BITMASK})))"
    lookup_keys_df = with_expressions(
        with_expressions(unmatched_df, pattern=bitmask_expr),
        clue=_partial_key_expr(PREVIOUS_RACE_KEY),
    ).select("entry_id", "pattern", *_LOOKUP_KEY)
    lookup_keys_df = materialize(lookup_keys_df, "searches")
    matches_df = lookup_join(
        lookup_keys_df,
        _find_latest_matching_starts(runners_df.filter(HAS_ENTRY_KEY), lookup_keys_df),
        _LOOKUP_KEY,
        "inner",
    )
    repairs_df = matches_df.groupBy("entry_id").agg(
        *aliased_columns(
            repaired="max(if(pattern > 0, earlier, NULL))",
            redirected="max(if(pattern = 0, earlier, NULL))",
        )
    )

    statuses = ("exact", "repaired", "redirected")
    when_clauses = " ".join(
        f"WHEN {status} IS NOT NULL THEN '{status}'" for status in statuses
    )
    return with_expressions(
        runners_df.join(repairs_df, "entry_id", "left"),
        link=f"coalesce({', '.join(statuses)})",
    ).selectExpr(
        "entry_id",
        *(RACE_KEY if with_race_key else ()),
        f"CASE WHEN {IS_DEBUT} THEN 'debut' {when_clauses} ELSE 'unresolved' END AS status",
        *(f"link.{name} AS previous_{name}" for name in ("entry_id", *ENTRY_KEY)),
        "bigint(datediff(race_date, link.race_date)) AS days_since_last_race",
    )


def store_linked_history(entries_df: DataFrame, path: str) -> DataFrame:
    """Write the entries joined with the `repair_pointers` columns, and return those columns from the stored table."""
    links_df = repair_pointers(entries_df, with_race_key=True)
    with tuned(entries_df.sparkSession, COPARTITIONED_JOIN_CONF):
        stored_df = store_table(
            Placement.of(entries_df).attach(entries_df, links_df), path
        )
    return stored_df.select(*links_df.drop(*RACE_KEY).columns)


def _partial_key_expr(key_cols: tuple[str, ...]) -> str:
    return struct_of(
        f"if(pattern & {2**bit} > 0, {name}, NULL) AS part_{bit}"
        for bit, name in enumerate(key_cols)
    )


def _find_latest_matching_starts(
    starts_df: DataFrame, lookup_keys_df: DataFrame
) -> DataFrame:
    """For each horse, partial key and date, return the latest matching start before that date as `earlier`.

    Starts are first aggregated to one per day, so the number of dates bounds the window size even for common names.
    """
    candidates_df = lookup_join(
        starts_df,
        lookup_keys_df.select("horse", "pattern").distinct(),
        ["horse"],
        "inner",
    )
    keyed_candidates_df = with_expressions(
        candidates_df, clue=_partial_key_expr(RACE_KEY)
    ).select(*_LOOKUP_KEY, "start")
    daily_groups = keyed_candidates_df.unionByName(
        lookup_keys_df.select(*_LOOKUP_KEY), allowMissingColumns=True
    ).groupBy(*_LOOKUP_KEY)
    prior_days_window = "PARTITION BY horse, clue ORDER BY race_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return daily_groups.agg(*aliased_columns(start="max(start)")).selectExpr(
        *_LOOKUP_KEY, f"max(start) OVER ({prior_days_window}) AS earlier"
    )
