"""Trainer performance statistics. Despite its name, `trainer_win_pct` is the share of starts with a top-3 finish."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from formline.functions.expressions import (
    all_not_null,
    with_expressions,
    aliased_columns,
    divide_or_zero,
)
from formline.functions.racing import HAS_RACE_KEY, TOP3, TRAINER
from formline.operators.joins import lookup_join
from formline.operators.skew import HotKeys
from formline.operators.windows import with_window_aggregates
from formline.schema import RACE_KEY

TRAINER_DAY_KEY = ("trainer_full_name", "race_date")
RUNNING_RECORD_COLUMNS = ("trainer_wins", "trainer_entries", "trainer_win_pct")
PRIOR_RECORD_COLUMNS = ("prior_starts", "prior_top3", "trainer_win_pct")

_TRAINER_DAY_WINDOW = "PARTITION BY trainer_full_name ORDER BY unix_date(race_date)"


def with_trainer_name(df: DataFrame) -> DataFrame:
    """Add `trainer_full_name`, the grouping key used by the other functions in this module."""
    return with_expressions(df, trainer_full_name=TRAINER)


def with_running_record(entries: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add each trainer's running top-3 count, prior start count and top-3 rate. Null trainer names form one group.

    The top-3 count includes the current row's result and then subtracts 1 regardless of that result, so the
    rate leaks the label. Use `with_prior_rate` for model training.
    """
    running_totals = with_window_aggregates(
        entries,
        ["trainer_full_name"],
        (*RACE_KEY, "dollar_odds", "entry_id"),
        running={"_starts": "1", "_top3": f"int({TOP3})"},
        hot=hot,
    )
    trainer_stats = with_expressions(
        running_totals,
        trainer_wins="if(official_final_position IS NULL, NULL, greatest(_top3 - 1, 0))",
        trainer_entries="_starts - 1",
    ).drop("_starts", "_top3")
    return with_expressions(
        trainer_stats,
        trainer_win_pct="if(trainer_entries = 0, 0D, trainer_wins / trainer_entries)",
    )


def get_trainer_starts(entries: DataFrame) -> DataFrame:
    """Return `starts` and `top3` indicators for each entry that has a race key and a trainer name."""
    return entries.filter(
        f"{HAS_RACE_KEY} AND trainer_full_name IS NOT NULL"
    ).selectExpr(*TRAINER_DAY_KEY, "1L AS starts", f"bigint({TOP3}) AS top3")


def sum_by_day(starts: DataFrame) -> DataFrame:
    """Aggregate `get_trainer_starts` output to one row per trainer and day, limiting skew from busy trainers."""
    return starts.groupBy(*TRAINER_DAY_KEY).agg(
        *aliased_columns(starts="sum(starts)", top3="sum(top3)")
    )


def with_prior_rate(
    runners: DataFrame,
    starts: DataFrame | None = None,
    row_id: str = "entry_id",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `prior_starts`, `prior_top3` and `trainer_win_pct` from the days before each runner's race.

    `starts` is the output of `get_trainer_starts`; if omitted, the history is derived from `runners`. Runners with
    no trainer, date or prior start get zeros. `hot` holds the skewed trainer-day keys in `runners`, if known.
    """
    # Include lookup dates with no starts as zero-count rows, which turns an as-of join into an equi-join.
    keyed_runners = runners.filter(all_not_null(TRAINER_DAY_KEY))
    if starts is None:
        padded_starts = with_expressions(
            keyed_runners,
            starts=f"bigint({HAS_RACE_KEY})",
            top3=f"bigint({HAS_RACE_KEY} AND {TOP3})",
        )
    else:
        padded_starts = starts.unionByName(
            keyed_runners.selectExpr(*TRAINER_DAY_KEY, "0L AS starts", "0L AS top3")
        )
    prior_totals = sum_by_day(padded_starts).selectExpr(
        *TRAINER_DAY_KEY,
        f"{_cumulative_sum_expr('starts', 1)} AS prior_starts",
        f"{_cumulative_sum_expr('top3', 1)} AS prior_top3",
    )
    return with_expressions(
        lookup_join(
            runners, prior_totals, TRAINER_DAY_KEY, spread_by=[row_id], hot=hot
        ),
        prior_starts="coalesce(prior_starts, 0)",
        prior_top3="coalesce(prior_top3, 0)",
        trainer_win_pct=divide_or_zero("prior_top3", "prior_starts"),
    )


def filter_history_before(entries: DataFrame, cutoff: date | str) -> DataFrame:
    """Return entries with a race date strictly before `cutoff`."""
    return entries.filter(col("race_date") < cutoff)


def compute_rates_as_of(entries: DataFrame, cutoff: date | str) -> DataFrame:
    """Compute each trainer's start count and top-3 rate before `cutoff`. Null trainer names form one group."""
    return (
        filter_history_before(entries.filter(HAS_RACE_KEY), cutoff)
        .groupBy("trainer_full_name")
        .agg(*aliased_columns(starts="count(*)", top3=f"count_if({TOP3})"))
        .withColumn("cutoff", lit(cutoff).cast("date"))
        .selectExpr(
            "trainer_full_name",
            "cutoff",
            "starts",
            "top3",
            "top3 / starts AS trainer_win_pct",
        )
    )


def compute_recent_form(
    entries: DataFrame, lookback_days: tuple[int, ...] = (30, 365)
) -> DataFrame:
    """Compute rolling start counts and top-3 rates per trainer and race day, excluding the current day."""
    rolling_exprs = []
    for days in lookback_days:
        starts_expr, top3_expr = (
            f"({_cumulative_sum_expr(column, 1)} - {_cumulative_sum_expr(column, days + 1)})"
            for column in ("starts", "top3")
        )
        rolling_exprs += [
            f"{starts_expr} AS starts_{days}",
            f"{divide_or_zero(top3_expr, starts_expr)} AS top3_rate_{days}",
        ]
    return sum_by_day(get_trainer_starts(entries)).selectExpr(
        *TRAINER_DAY_KEY, *rolling_exprs
    )


def _cumulative_sum_expr(column: str, days_ago: int) -> str:
    return f"coalesce(sum({column}) OVER ({_TRAINER_DAY_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND {days_ago} PRECEDING), 0)"
