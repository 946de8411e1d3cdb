"""Classifier evaluation metrics computed from `target`, `target_prediction` and the class-1 `probability`.

`group_cols` lists the columns that identify a model or segment. Each metric excludes rows that are missing
its required inputs. All metrics use map-side aggregation to reduce rows to counts first.
"""

from collections.abc import Mapping, Sequence

import pandas as pd
from numpy.random import default_rng
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    col,
    pandas_udf,
    posexplode_outer,
    xxhash64,
)

from formline.functions import focal
from formline.functions.confusion import (
    ACCURACY,
    CONFUSION_COUNT_COLUMNS,
    F1,
    HAS_VALID_PREDICTION,
    HAS_VALID_SCORE,
    KAPPA,
    MCC,
    PRECISION,
    RECALL,
    confusion_counts,
)
from formline.functions.expressions import array_of, with_expressions, aliased_columns
from formline.functions.racing import HAS_ENTRY_KEY, HAS_RACE_KEY, RACE_MONTH
from formline.operators.skew import find_hot_keys
from formline.operators.windows import top_n_per_group, with_window_aggregates
from formline.schema import ENTRY_KEY, RACE_KEY

BY_MODEL = ("model_name",)

SEGMENTS = {
    "all": "'all'",
    "track": "track_code",
    "month": "date_format(race_date, 'yyyy-MM')",
    "odds": "CASE WHEN dollar_odds < 3 THEN 'short' WHEN dollar_odds < 10 THEN 'middle' "
    "WHEN dollar_odds >= 10 THEN 'long' END",
}


def compute_confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return the confusion matrix counts for each group."""
    return (
        scored_df.where(HAS_VALID_PREDICTION)
        .groupBy(*group_cols)
        .agg(*aliased_columns(**confusion_counts()))
    )


def compute_agreement_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return the confusion counts, accuracy, Cohen's kappa and Matthews correlation for each group."""
    return with_agreement_metrics(compute_confusion_matrix(scored_df, group_cols))


def with_agreement_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, kappa and Matthews correlation to confusion counts."""
    return with_expressions(counts_df, accuracy=ACCURACY, kappa=KAPPA, mcc=MCC)


def build_classification_report(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return precision, recall, F1 and support per observed or predicted class, plus macro and weighted averages."""
    return build_report_from_confusion(
        compute_confusion_matrix(scored_df, group_cols), group_cols
    )


def build_report_from_confusion(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build the classification report from one row of confusion counts per group."""
    class_counts_df = counts_df.selectExpr(
        *group_cols, "stack(2, '0', tn, fn, fp, '1', tp, fp, fn) AS (class, tp, fp, fn)"
    )
    # Each class contributes to its own report row and both averages, so every row is a weighted mean.
    weighted_df = class_counts_df.where("tp + fp + fn > 0").selectExpr(
        "*",
        "stack(3, class, 1L, 'macro avg', 1L, 'weighted avg', tp + fn) AS (label, weight)",
    )
    metric_exprs = {"precision": PRECISION, "recall": RECALL, "f1": F1}
    mean_exprs = {
        name: f"sum(weight * {expr}) / sum(weight)"
        for name, expr in metric_exprs.items()
    }
    return weighted_df.groupBy(*group_cols, "label").agg(
        *aliased_columns(**mean_exprs, support="sum(tp + fn)")
    )


def compute_segment_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    segments: Mapping[str, str] = SEGMENTS,
) -> DataFrame:
    """Compute accuracy and Matthews correlation for every `segment` of each `dimension` in one pass."""
    segmented_df = scored_df.unpivot(
        [*group_cols, "target", "target_prediction"],
        aliased_columns(**segments),
        "dimension",
        "segment",
    )
    return with_expressions(
        compute_confusion_matrix(segmented_df, [*group_cols, "dimension", "segment"]),
        accuracy=ACCURACY,
        mcc=MCC,
    )


def compute_focal_loss(
    scored_df: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    alpha: float | None = None,
    gamma: float | None = None,
) -> DataFrame:
    """Compute focal loss per group. By default, `alpha` and `gamma` are derived from the group's class balance."""
    # A derived gamma is only known after aggregation. It has few possible values, so sum for each to avoid a second pass.
    gammas = focal.GAMMAS if gamma is None else [gamma]
    loss_exprs = {
        f"losses_{target}": array_of(
            f"sum(if(target = {target}, {focal.unweighted_loss(g)}, 0))" for g in gammas
        )
        for target in (0, 1)
    }
    losses_df = with_expressions(
        scored_df.where(HAS_VALID_SCORE)
        .groupBy(*group_cols)
        .agg(*aliased_columns(**focal.CLASS_COUNTS, **loss_exprs)),
        samples="negatives + positives",
        alpha=focal.alpha() if alpha is None else f"{alpha}D",
        gamma=focal.gamma() if gamma is None else f"{gamma}D",
    )
    gamma_index = f"int(array_position({array_of(f'{g}D' for g in gammas)}, gamma)) - 1"
    total_loss = (
        f"alpha * losses_1[{gamma_index}] + (1 - alpha) * losses_0[{gamma_index}]"
    )
    return losses_df.selectExpr(
        *group_cols,
        "samples",
        "alpha",
        "gamma",
        f"{total_loss} AS loss_sum",
        f"try_divide({total_loss}, samples) AS loss_mean",
    )


def sweep_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute metrics for each integer `threshold_pct` from 0 to 100, predicting 1 above the threshold."""
    # Multiplying by 100 can round across a threshold, so the nearest threshold is compared directly.
    nearest_pct = "bigint(rint(probability * 100))"
    exceeded_expr = f"{nearest_pct} + int(probability > {nearest_pct} / 100)"
    histogram_df = (
        scored_df.where(HAS_VALID_SCORE)
        .groupBy(*group_cols, "target", *aliased_columns(exceeded=exceeded_expr))
        .agg(*aliased_columns(n="count(*)"))
    )
    counts_df = (
        histogram_df.selectExpr("*", "explode(sequence(0L, 100L)) AS threshold_pct")
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            *aliased_columns(
                **confusion_counts(
                    prediction="int(threshold_pct < exceeded)", weight="n"
                )
            )
        )
    )
    return with_expressions(counts_df, precision=PRECISION, recall=RECALL, mcc=MCC)


def calibration(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL, num_bins: int = 10
) -> DataFrame:
    """Compute mean probability, observed rate and Brier score in equal-width probability bins."""
    bin_expr = " + ".join(
        [
            "0L",
            *(
                f"int(probability >= {edge} / {num_bins})"
                for edge in range(1, num_bins)
            ),
        ]
    )
    metric_cols = aliased_columns(
        samples="count(*)",
        mean_probability="avg(probability)",
        observed_rate="avg(target)",
        brier="avg(pow(probability - target, 2))",
    )
    return (
        scored_df.where(HAS_VALID_SCORE)
        .groupBy(*group_cols, *aliased_columns(bin=bin_expr))
        .agg(*metric_cols)
    )


def compute_roc_auc(
    labelled_df: DataFrame,
    score_exprs: Mapping[str, str],
    group_cols: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Compute the exact ROC AUC of several scores over the same rows. The AUC is null if a class is absent.

    A running count over the distinct scores avoids a pairwise join: each positive counts the negatives
    with a lower score, plus half of those with a tied score.

    Args:
        labelled_df: Rows with a 0/1 `target`.
        score_exprs: Maps each output column name to a non-null score expression. Higher scores indicate class 1.
        group_cols: Columns to group by.
    """
    curve_key = [*group_cols, "ordering"]
    score_cols = aliased_columns(
        **{name: f"double({expr})" for name, expr in score_exprs.items()}
    )
    scores_df = labelled_df.where("target IN (0, 1)").unpivot(
        [*group_cols, "target"], score_cols, "ordering", "score"
    )
    score_counts_df = scores_df.groupBy(*curve_key, "score").agg(
        *aliased_columns(**focal.CLASS_COUNTS)
    )
    cumulative_df = with_window_aggregates(
        score_counts_df,
        curve_key,
        ["score"],
        running={"passed": "negatives"},
        hot=find_hot_keys(scores_df, curve_key),
    )

    class_totals = {
        name: f"sum({name}) DIV {len(score_exprs)}"
        for name in ("positives", "negatives")
    }
    u_statistics = {
        name: f"sum(if(ordering = '{name}', positives * (passed - negatives / 2), 0))"
        for name in score_exprs
    }
    totals_df = cumulative_df.groupBy(*group_cols).agg(
        *aliased_columns(**class_totals, **u_statistics)
    )
    return with_expressions(
        totals_df,
        **{
            name: f"try_divide({name}, double(positives) * negatives)"
            for name in score_exprs
        },
    )


def compare_auc_to_market(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compare each model's ROC AUC with that of the betting odds on the same runners."""
    with_odds_df = scored_df.where(f"{HAS_VALID_SCORE} AND dollar_odds IS NOT NULL")
    return compute_roc_auc(
        with_odds_df,
        {"model_auc": "probability", "market_auc": "-dollar_odds"},
        group_cols,
    )


def compute_pairwise_agreement(scored_df: DataFrame) -> DataFrame:
    """Compare each pair of models with the same target type, using their latest scores for the runners both scored.

    Runners are first aggregated into distinct prediction patterns, with one prediction per model.
    Model pairs are then generated from this small set of patterns rather than for every runner.
    """
    runner_key = ("target_type", *ENTRY_KEY)
    latest_df = top_n_per_group(
        scored_df.where(f"{HAS_ENTRY_KEY} AND {HAS_VALID_PREDICTION}"),
        ["model_name", *runner_key],
        "scored_at DESC, target_prediction DESC, target DESC",
    )
    prediction_struct = "struct(model_name, target_prediction AS said, target_prediction = target AS correct)"
    patterns_df = (
        latest_df.groupBy(*runner_key)
        .agg(
            *aliased_columns(verdicts=f"sort_array(collect_list({prediction_struct}))")
        )
        .groupBy("target_type", "verdicts")
        .agg(*aliased_columns(runners="count(*)"))
    )
    pairs_df = patterns_df.selectExpr(
        "*", "posexplode(verdicts) AS (position, a)"
    ).selectExpr(
        "target_type",
        "runners",
        "a",
        "explode(slice(verdicts, position + 2, size(verdicts))) AS b",
    )
    counts_df = pairs_df.groupBy(
        "target_type", *aliased_columns(model_a="a.model_name", model_b="b.model_name")
    ).agg(
        *aliased_columns(
            shared="sum(runners)",
            only_a_right="sum(if(a.correct AND NOT b.correct, runners, 0))",
            only_b_right="sum(if(b.correct AND NOT a.correct, runners, 0))",
            **confusion_counts("a.said", "b.said", weight="runners"),
        )
    )
    return with_expressions(counts_df, agreement=ACCURACY, kappa=KAPPA).drop(
        *CONFUSION_COUNT_COLUMNS
    )


def compute_top_pick_returns(scored_df: DataFrame) -> DataFrame:
    """Compute monthly and cumulative returns from a one-unit bet on each win model's top pick in every race."""
    eligible_df = scored_df.where(
        f"target_type = 'win' AND {HAS_RACE_KEY} AND probability BETWEEN 0 AND 1 AND dollar_odds > 0"
    )
    top_picks_df = top_n_per_group(
        eligible_df,
        ["model_name", *RACE_KEY],
        "probability DESC, dollar_odds, horse_name NULLS LAST, target NULLS LAST",
    )
    monthly_df = top_picks_df.groupBy(
        "model_name", *aliased_columns(race_month=RACE_MONTH)
    ).agg(
        *aliased_columns(
            bets="count(*)",
            wins="count_if(target = 1)",
            returned="sum(if(target = 1, dollar_odds + 1, 0))",
        )
    )
    running_window = "OVER (PARTITION BY model_name ORDER BY race_month)"
    return with_expressions(
        monthly_df,
        return_per_bet="returned / bets",
        running_return_per_bet=f"sum(returned) {running_window} / sum(bets) {running_window}",
    )


def bootstrap_confidence_intervals(
    scored_df: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    num_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute bootstrap confidence intervals for accuracy and Matthews correlation, resampling whole races.

    The Poisson bootstrap (Hanley and MacGibbon, 2006) gives each race a Poisson(1) weight. Races with the
    same confusion counts are interchangeable, so m of them need one Poisson(m) draw, and the resampling cost
    does not grow with the row count. Draws are seeded from the counts, so results are reproducible.
    """

    @pandas_udf("array<bigint>")
    def sample_poisson_weights(keys: pd.Series, means: pd.Series) -> pd.Series:
        pairs = zip(keys, means, strict=True)
        return pd.Series(
            [
                default_rng([seed, key % 2**64]).poisson(mean, num_resamples)
                for key, mean in pairs
            ]
        )

    race_counts_df = compute_confusion_matrix(
        scored_df.where(HAS_RACE_KEY), [*group_cols, *RACE_KEY]
    )
    patterns_df = race_counts_df.groupBy(*group_cols, *CONFUSION_COUNT_COLUMNS).agg(
        *aliased_columns(races="count(*)")
    )
    # Resample 0 is the original sample.
    weights = array_prepend(
        sample_poisson_weights(
            xxhash64(*group_cols, *CONFUSION_COUNT_COLUMNS), "races"
        ),
        col("races"),
    )
    resampled_df = (
        patterns_df.select(
            *group_cols,
            *CONFUSION_COUNT_COLUMNS,
            posexplode_outer(weights).alias("resample", "weight"),
        )
        .groupBy(*group_cols, "resample")
        .agg(
            *aliased_columns(
                races="sum(weight)",
                **{name: f"sum(weight * {name})" for name in CONFUSION_COUNT_COLUMNS},
            )
        )
        .where("races > 0")
    )
    tail_prob = (1 - confidence_level) / 2
    agg_exprs = {"races": "max(if(resample = 0, races, NULL))"}
    for name, expr in {
        "accuracy": ACCURACY,
        "mcc": f"least(greatest({MCC}, -1), 1)",
    }.items():
        agg_exprs[name] = f"max(if(resample = 0, {expr}, NULL))"
        agg_exprs[f"{name}_low"] = (
            f"percentile({expr}, {tail_prob}D) FILTER (WHERE resample > 0)"
        )
        agg_exprs[f"{name}_high"] = (
            f"percentile({expr}, {1 - tail_prob}D) FILTER (WHERE resample > 0)"
        )
    return resampled_df.groupBy(*group_cols).agg(*aliased_columns(**agg_exprs))
