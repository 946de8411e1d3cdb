"""Isotonic calibration: fit a non-decreasing map from each model's scores to observed positive rates.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so distinct scores are
sorted globally and pooled within each batch. Only the much smaller set of pools is then shuffled by model.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from formline.functions.expressions import with_expressions, aliased_columns
from formline.functions.racing import HAS_RACE_KEY
from formline.operators.joins import lookup_join
from formline.operators.windows import top_n_per_group
from formline.plans.splits import build_split_column
from formline.sources.scratch import materialize

CALIBRATION_KEY = ("model_name", "target_type")

_POOL_SCHEMA = "model_name string, target_type string, low double, high double, n bigint, hits bigint"
_HAS_SCORE = "probability BETWEEN 0 AND 1"

# Number of equal-width score bins. Joining on the bin means each row is compared with only a few segments.
_NUM_SCORE_BINS = 1000


def with_score_split(scored_df: DataFrame) -> DataFrame:
    """Add a chronological `split` computed over the races of all models; null if the race key is incomplete."""
    return scored_df.withColumn(
        "split", when(expr(HAS_RACE_KEY), build_split_column(scored_df))
    )


def fit_calibration_maps(scored_df: DataFrame) -> DataFrame:
    """Fit each map as pools of increasing rate, with a score range (`low`, `high`), row count `n` and `hits`."""
    by_score = scored_df.where(f"target IN (0, 1) AND {_HAS_SCORE}").groupBy(
        *CALIBRATION_KEY, *aliased_columns(low="probability")
    )
    levels = materialize(
        by_score.agg(
            *aliased_columns(high="max(probability)", n="count(*)", hits="sum(target)")
        ),
        "levels",
    )
    pooled_df = levels.orderBy(*CALIBRATION_KEY, "low").mapInPandas(
        _pool_batches, _POOL_SCHEMA
    )
    return pooled_df.groupBy(*CALIBRATION_KEY).applyInPandas(
        _pool_adjacent_violators, _POOL_SCHEMA
    )


def apply_calibration_maps(scored_df: DataFrame, maps_df: DataFrame) -> DataFrame:
    """Add `fit_rows` and `calibrated_probability`, linearly interpolated between pools and clamped at both ends."""
    score_window = f"OVER (PARTITION BY {', '.join(CALIBRATION_KEY)} ORDER BY low)"
    segments_df = with_expressions(
        maps_df,
        start=f"if(row_number() {score_window} = 1, 0D, low)",
        stop=f"lead(low, 1, 2D) {score_window}",
        rate="hits / n",
        rise=f"coalesce(lead(hits / n) {score_window} - hits / n, 0D)",
        fit_rows=f"sum(n) OVER (PARTITION BY {', '.join(CALIBRATION_KEY)})",
    )
    segment_bins_df = with_expressions(
        segments_df,
        _cell=f"explode(sequence({_score_bin_expr('start')}, {_score_bin_expr('least(stop, 1D)')}))",
    )
    unscored_bin_df = with_expressions(
        top_n_per_group(segments_df, CALIBRATION_KEY, "low"), _cell="-1"
    )
    bin_aggs = aliased_columns(
        fit_rows="max(fit_rows)",
        _segments="collect_list(struct(start, high, stop, rate, rise))",
    )
    bins_df = (
        segment_bins_df.union(unscored_bin_df)
        .groupBy(*CALIBRATION_KEY, "_cell")
        .agg(*bin_aggs)
    )

    binned_scores_df = with_expressions(
        scored_df, _cell=f"if({_HAS_SCORE}, {_score_bin_expr('probability')}, -1)"
    )
    joined_df = lookup_join(
        binned_scores_df,
        bins_df,
        [*CALIBRATION_KEY, "_cell"],
        spread_by=scored_df.columns,
    )
    segment_expr = "filter(_segments, own -> _cell >= 0 AND own.start <= probability AND probability < own.stop)"
    interpolation_expr = "own.rate + own.rise * greatest(probability - own.high, 0D) / (own.stop - own.high)"
    calibrated_df = with_expressions(
        joined_df,
        calibrated_probability=f"get(transform({segment_expr}, own -> {interpolation_expr}), 0)",
    )
    return with_expressions(calibrated_df, fit_rows="coalesce(fit_rows, 0)").drop(
        "_cell", "_segments"
    )


def _score_bin_expr(score: str) -> str:
    return f"int({score} * {_NUM_SCORE_BINS})"


def _pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, levels in batch.groupby(list(CALIBRATION_KEY), dropna=False):
            yield _pool_adjacent_violators(levels)


def _pool_adjacent_violators(levels: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools of one calibration map until their rates are strictly increasing."""
    pools = []
    for *key, low, high, n, hits in levels.sort_values("low").itertuples(index=False):
        while pools and pools[-1][-1] * n >= hits * pools[-1][-2]:
            *_, low, _, prev_n, prev_hits = pools.pop()
            n, hits = n + prev_n, hits + prev_hits
        pools.append((*key, low, high, n, hits))
    return pd.DataFrame(pools, columns=levels.columns)
