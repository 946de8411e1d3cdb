"""Data quality checks that locate problems in the downloaded files, snapshot and history that would distort features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from formline.functions.expressions import (
    all_not_null,
    array_of,
    with_expressions,
    aliased_columns,
    struct_of,
)
from formline.functions.names import normalize_name
from formline.functions.racing import (
    HAS_ENTRY_KEY,
    HAS_RACE_KEY,
    IS_DEBUT,
    RACE_MONTH,
    TRAINER,
)
from formline.operators.joins import lookup_join
from formline.operators.skew import find_hot_keys
from formline.operators.windows import with_window_aggregates
from formline.plans.lookups import with_previous_starts
from formline.plans.validation import validate_entries
from formline.schema import (
    BLANK_COLUMNS,
    ENTRY_KEY,
    ENTRY_TYPES,
    MEETING_KEY,
    PREVIOUS_START_KEY,
    PREVIOUS_RACE_KEY,
    RACE_KEY,
    NULL_SENTINEL,
)
from formline.sources.chart_xml import IS_CHART_FILE, parse_charts
from formline.sources.scratch import materialize
from formline.sources.selector import STANDARD_SELECTOR

# Race-level columns, which should have the same value in every row of a race.
_RACE_LEVEL_COLUMNS = (
    "race_type",
    "distance",
    "race_purse",
    "course_surface",
    "track_conditions",
    "win_time",
    "par_time",
)


def audit_chart_files(files_df: DataFrame) -> DataFrame:
    """Return each downloaded file's status and counts, with the original's path in `copy_of` for exact duplicates."""
    documents_df = with_expressions(
        files_df, content=f"if({IS_CHART_FILE}, content, NULL)"
    )
    charts_df = parse_charts(documents_df, STANDARD_SELECTOR.only(ENTRY_KEY))
    counts_df = with_expressions(
        with_expressions(
            charts_df,
            sizes="transform(races, race -> coalesce(array_size(race.ENTRY), 0))",
        ),
        races="bigint(array_size(sizes))",
        empty_races="bigint(array_size(filter(sizes, runners -> runners = 0)))",
        entries="aggregate(sizes, 0L, (total, runners) -> total + runners)",
    )
    status_expr = f"""CASE WHEN NOT {IS_CHART_FILE} THEN 'ignored' WHEN malformed THEN 'malformed'
        WHEN entries = 0 THEN 'no_entries' WHEN NOT {all_not_null(MEETING_KEY)} THEN 'unkeyed' ELSE 'ok' END"""
    # Shuffle digests instead of file contents. Unusable files are hashed by path, so they never count as duplicates.
    digest_expr = "sha2(if(status = 'ok', content, file_path), 256) AS digest"
    status_df = with_expressions(counts_df, status=status_expr)
    summary_df = status_df.selectExpr(
        "file_path", "status", "races", "empty_races", "entries", digest_expr
    )
    audit_df = with_window_aggregates(
        materialize(summary_df, "file-audit"),
        ["status", "digest"],
        ["file_path"],
        totals={"copy_of": "min(file_path)"},
    )
    return with_expressions(audit_df, copy_of="nullif(copy_of, file_path)").drop(
        "digest"
    )


def find_cast_errors(snapshot_df: DataFrame) -> DataFrame:
    """Return one row per value in a text snapshot that cannot be cast to its column's type."""
    # Use inline_outer so the optimizer does not repeat every cast in an inferred filter on the array size.
    errors_df = validate_entries(snapshot_df).selectExpr(
        "row_id", "inline_outer(invalid_values)"
    )
    return errors_df.filter("column_name IS NOT NULL")


def profile_blanks(snapshot_df: DataFrame) -> DataFrame:
    """Count the missing and single-space values in each text column in one scan."""
    profiles_expr = array_of(
        f"struct('{name}' AS column_name, count(*) AS total_rows, count_if({name} IS NULL OR {name} = '') AS nulls, "
        f"count_if({name} = ' ') AS single_spaces)"
        for name in ENTRY_TYPES
    )
    counts_df = snapshot_df.agg(*aliased_columns(profiles=profiles_expr)).selectExpr(
        "inline(profiles)"
    )
    nullified_count = when(
        col("column_name").isin(*BLANK_COLUMNS), col("single_spaces")
    ).otherwise(0)
    return counts_df.withColumn("nulls_after_cleanup", col("nulls") + nullified_count)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per input column with its null count."""
    counts_expr = array_of(
        f"struct('{name}' AS column_name, count_if(`{name}` IS NULL) AS nulls)"
        for name in df.columns
    )
    return df.agg(*aliased_columns(counts=counts_expr)).selectExpr("inline(counts)")


def find_duplicate_entry_keys(entries_df: DataFrame) -> DataFrame:
    """Return each duplicated entry key with its row count and number of distinct versions."""
    # Group by a 128-bit fingerprint to avoid shuffling free text. xxhash64 skips nulls, so also hash null flags.
    value_cols = [name for name in ENTRY_TYPES if name not in ENTRY_KEY]
    null_flags = array_of(f"{name} IS NULL" for name in value_cols)
    fingerprint_cols = aliased_columns(
        high=f"xxhash64(nulls, {', '.join(value_cols)})",
        low=f"xxhash64({', '.join(value_cols)}, nulls)",
    )
    versions_df = (
        entries_df.filter(HAS_ENTRY_KEY)
        .selectExpr("*", f"xxhash64({null_flags}) AS nulls")
        .groupBy(*ENTRY_KEY, *fingerprint_cols)
        .agg(
            *aliased_columns(
                copies="count(*)",
                first_entry_id="min(entry_id)",
                last_entry_id="max(entry_id)",
            )
        )
    )
    agg_cols = aliased_columns(
        copies="sum(copies)",
        versions="count(*)",
        first_entry_id="min(first_entry_id)",
        last_entry_id="max(last_entry_id)",
    )
    return versions_df.groupBy(*ENTRY_KEY).agg(*agg_cols).filter("copies > 1")


def get_latest_loads(entries_df: DataFrame) -> DataFrame:
    """Keep the latest load of each meeting. Rows with an incomplete meeting key are always kept."""
    reloaded_df = (
        entries_df.filter(all_not_null(MEETING_KEY))
        .groupBy(*MEETING_KEY)
        .agg(*aliased_columns(_oldest="min(loaded_at)", _newest="max(loaded_at)"))
        .filter("_oldest < _newest")
        .drop("_oldest")
    )
    joined_df = lookup_join(
        entries_df, materialize(reloaded_df, "reloaded-meetings"), MEETING_KEY
    )
    return joined_df.filter("_newest IS NULL OR loaded_at = _newest").drop("_newest")


def check_race_integrity(entries_df: DataFrame) -> DataFrame:
    """Return one row per race and failed integrity check, with the number of affected rows."""
    race_struct = struct_of(_RACE_LEVEL_COLUMNS)
    count_exprs = {
        "runners": "count(*)",
        "winners": "count_if(official_final_position = 1)",
        "unfinished": "count_if(official_final_position IS NULL)",
        "unpriced": "count_if(dollar_odds IS NULL)",
        "repeated": "if(count(horse_name) > 1, count(*), 0)",
    }
    horse_counts_df = entries_df.groupBy(*ENTRY_KEY).agg(
        *aliased_columns(
            **count_exprs, low=f"min({race_struct})", high=f"max({race_struct})"
        )
    )
    race_counts_df = horse_counts_df.groupBy(*RACE_KEY).agg(
        *aliased_columns(
            **{name: f"sum({name})" for name in count_exprs},
            conflicting="min(low) != max(high)",
        )
    )
    affected_row_exprs = {
        "incomplete_key": f"if({HAS_RACE_KEY}, 0, runners)",
        "single_runner": "if(runners = 1, runners, 0)",
        "no_winner": "if(winners = 0, runners, 0)",
        "several_winners": "if(winners > 1, winners, 0)",
        "missing_finish": "unfinished",
        "missing_odds": "unpriced",
        "repeated_horse": "repeated",
        "conflicting_fields": "if(conflicting, runners, 0)",
    }
    checks_df = race_counts_df.unpivot(
        list(RACE_KEY),
        aliased_columns(**affected_row_exprs),
        "problem",
        "affected_rows",
    )
    return checks_df.filter("affected_rows > 0")


def audit_pointers(entries_df: DataFrame) -> DataFrame:
    """Count previous-start pointers by track, month and resolution status."""
    known_races_df = (
        entries_df.select(*RACE_KEY)
        .distinct()
        .toDF(*PREVIOUS_RACE_KEY)
        .selectExpr("*", "true AS race_known")
    )
    linked_df = with_previous_starts(
        entries_df, entries_df, ["entry_id", "official_final_position"]
    )
    joined_df = lookup_join(
        linked_df,
        known_races_df,
        PREVIOUS_RACE_KEY,
        hot=find_hot_keys(entries_df, PREVIOUS_RACE_KEY),
    )
    status_expr = f"""CASE
        WHEN {IS_DEBUT} THEN 'debut'
        WHEN NOT {all_not_null(PREVIOUS_START_KEY)} THEN 'incomplete'
        WHEN last_pp_race_number = {NULL_SENTINEL} THEN 'sentinel'
        WHEN race_known IS NULL THEN 'race_missing'
        WHEN recent_0_entry_id IS NULL THEN 'horse_missing'
        WHEN last_pp_race_date >= race_date THEN 'not_earlier'
        WHEN last_pp_race_finish != recent_0_official_final_position THEN 'finish_differs'
        ELSE 'resolved' END"""
    return joined_df.groupBy(
        "track_code", *aliased_columns(race_month=RACE_MONTH, status=status_expr)
    ).agg(*aliased_columns(entries="count(*)"))


def find_missing_meetings(entries_df: DataFrame) -> DataFrame:
    """Find meetings referenced by pointers but missing from the history, with affected row, horse and race counts."""
    pointers_df = entries_df.filter(
        f"{all_not_null(PREVIOUS_START_KEY)} AND last_pp_race_number != {NULL_SENTINEL}"
    )
    referenced_df = pointers_df.select(*PREVIOUS_START_KEY, "entry_id").toDF(
        *ENTRY_KEY, "entry_id"
    )
    dangling_df = lookup_join(
        referenced_df, entries_df.select(*MEETING_KEY).distinct(), MEETING_KEY, "anti"
    )
    min_race_date = entries_df.agg(F.min("race_date")).scalar()
    count_cols = aliased_columns(
        pointing_rows="count(*)",
        horses="count(DISTINCT horse_name)",
        races="count(DISTINCT race_number)",
    )
    meetings_df = dangling_df.groupBy(*MEETING_KEY).agg(*count_cols)
    return meetings_df.withColumn(
        "before_history", coalesce(col("race_date") < min_race_date, lit(True))
    )


def find_name_variants(entries_df: DataFrame) -> DataFrame:
    """Find spellings of horse and trainer names that differ only in case, accents or spacing."""
    spellings_df = (
        entries_df.unpivot(
            [], aliased_columns(horse="horse_name", trainer=TRAINER), "role", "spelling"
        )
        .filter("spelling IS NOT NULL")
        .groupBy("role", "spelling")
        .agg(*aliased_columns(entries="count(*)"))
        .select(
            "role",
            "spelling",
            normalize_name(col("spelling")).alias("folded_name"),
            "entries",
        )
    )
    variants_df = with_window_aggregates(
        materialize(spellings_df, "spellings"),
        ["role", "folded_name"],
        ["spelling"],
        totals={
            "spellings": "count(*)",
            "usual_spelling": "min_by(spelling, struct(-entries, spelling))",
        },
    )
    return variants_df.filter("spellings > 1").drop("spellings")
