"""Queries for class balance, baselines and model evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from formline.plans import labels, metrics
from formline.plans.splits import with_split
from formline.sources.tables import read_entries, read_scores


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, frequencies and the imbalance ratio for each target type and split."""
    return labels.compute_class_balance(
        _read_labels_with_split(spark, data_dir), ["target_type", "split"]
    )


def focal_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the focal loss class weight and focusing parameter from each target type's training labels."""
    return labels.compute_focal_parameters(
        _read_labels_with_split(spark, data_dir).filter("split = 'train'"),
        ["target_type"],
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report eval metrics for a baseline that always predicts the train split's majority class."""
    return labels.evaluate_majority_baseline(
        _read_labels_with_split(spark, data_dir), ["target_type"]
    )


def favourite_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate an odds-only baseline for each target, to measure a model's lift over the market."""
    return labels.evaluate_favourite_baseline(read_entries(spark, data_dir))


def agreement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, Cohen's kappa and Matthews correlation."""
    return metrics.compute_agreement_metrics(read_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.build_classification_report(read_scores(spark, data_dir))


def focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's focal loss, the imbalance-aware training objective."""
    return metrics.compute_focal_loss(read_scores(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by track, month and odds band to show where it underperforms."""
    return metrics.compute_segment_metrics(read_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and Matthews correlation at each decision threshold."""
    return metrics.sweep_thresholds(read_scores(spark, data_dir))


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's ROC AUC with that of the betting odds on the same runners."""
    return metrics.compare_auc_to_market(read_scores(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed rates to show miscalibration from class-weighted training."""
    return metrics.calibration(read_scores(spark, data_dir))


def model_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement on the same runners to identify candidates for stacking."""
    return metrics.compute_pairwise_agreement(read_scores(spark, data_dir))


def top_pick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-unit bet on each win model's top pick in every race, aggregated by month."""
    return metrics.compute_top_pick_returns(read_scores(spark, data_dir))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model's accuracy and Matthews correlation, resampling by race."""
    return metrics.bootstrap_confidence_intervals(read_scores(spark, data_dir))


def _read_labels_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.unpivot_labels(with_split(read_entries(spark, data_dir)))
