"""Prediction targets, class balance statistics and baselines for model evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formline.functions import focal
from formline.functions.confusion import ACCURACY
from formline.functions.expressions import array_of, with_expressions, aliased_columns
from formline.functions.racing import TARGET_TYPES, label
from formline.plans.enrichment import with_pre_race_features
from formline.plans.metrics import (
    compute_agreement_metrics,
    build_report_from_confusion,
)
from formline.plans.splits import with_split


def with_labels(entries: DataFrame) -> DataFrame:
    """Add `target_win`, `target_show` and `target_place`."""
    return with_expressions(
        entries,
        **{f"target_{target_type}": label(target_type) for target_type in TARGET_TYPES},
    )


def unpivot_labels(entries: DataFrame) -> DataFrame:
    """Return one row per runner and `target_type` with its `target`, excluding runners with no finishing position."""
    labels_expr = array_of(
        f"struct('{name}' AS target_type, {label(name)} AS target)"
        for name in TARGET_TYPES
    )
    return entries.filter("official_final_position IS NOT NULL").selectExpr(
        "*", f"inline({labels_expr})"
    )


def compute_class_balance(
    labelled: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and frequency of each observed `target` per group, plus the group's size and imbalance ratio."""
    counts = labelled.groupBy(*group_by).agg(*aliased_columns(**focal.CLASS_COUNTS))
    class_counts = counts.selectExpr(
        "*", "stack(2, 0L, negatives, 1L, positives) AS (target, class_count)"
    )
    return class_counts.filter("class_count > 0").selectExpr(
        *group_by,
        "target",
        "class_count",
        "negatives + positives AS total_samples",
        "class_count / (negatives + positives) AS class_frequency",
        f"{focal.IMBALANCE_RATIO} AS imbalance_ratio",
    )


def compute_focal_parameters(
    labelled: DataFrame,
    group_by: Sequence[str] = (),
    alpha_multiplier: float = 1.0,
    gamma_boost: float = 0.0,
) -> DataFrame:
    """Derive the focal loss `alpha` and `gamma` for each group from the class balance of its `target`."""
    counts = labelled.groupBy(*group_by).agg(*aliased_columns(**focal.CLASS_COUNTS))
    return counts.selectExpr(
        *group_by,
        "negatives + positives AS total_samples",
        f"{focal.IMBALANCE_RATIO} AS imbalance_ratio",
        f"{focal.alpha(alpha_multiplier)} AS alpha",
        f"{focal.gamma(gamma_boost)} AS gamma",
    )


def compute_majority_confusion_matrix(
    labelled: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the eval confusion matrix for always predicting the train split's majority class (0 on a tie)."""
    counts = labelled.groupBy(*group_by).agg(
        *aliased_columns(
            train_rows="count_if(split = 'train' AND target IS NOT NULL)",
            majority_class="bigint(sum(if(split = 'train', 2 * target - 1, 0)) > 0)",
            negatives="count_if(split = 'eval' AND target = 0)",
            positives="count_if(split = 'eval' AND target = 1)",
        )
    )
    return counts.filter("train_rows > 0 AND negatives + positives > 0").selectExpr(
        *group_by,
        "majority_class",
        "majority_class * positives AS tp",
        "majority_class * negatives AS fp",
        "(1 - majority_class) * positives AS fn",
        "(1 - majority_class) * negatives AS tn",
    )


def evaluate_majority_baseline(
    labelled: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute eval accuracy and per-class metrics for always predicting the train split's majority class."""
    confusion_matrix = with_expressions(
        compute_majority_confusion_matrix(labelled, group_by), accuracy=ACCURACY
    )
    report = build_report_from_confusion(
        confusion_matrix, [*group_by, "majority_class", "accuracy"]
    )
    return report.select(
        *group_by,
        "label",
        "majority_class",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "support",
    )


def evaluate_favourite_baseline(entries: DataFrame) -> DataFrame:
    """Evaluate a baseline that predicts finishing position from odds rank, per target type and split."""
    ranked = unpivot_labels(with_pre_race_features(with_split(entries)))
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {label(name, 'rank_in_odds')}" for name in TARGET_TYPES
    )
    predictions = with_expressions(
        ranked, target_prediction=f"coalesce(CASE target_type {when_clauses} END, 0)"
    )
    return compute_agreement_metrics(predictions, ["target_type", "split"])
