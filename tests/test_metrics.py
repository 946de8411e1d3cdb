"""Check metrics against hand-computed results, and approximations against exact values."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from formline.plans import labels, metrics
from formline.queries import evaluation, features, form
from formline.schema import RACE_KEY
from tests.support import make_dataframe, read_rows, run_sql, run_reference_query


def make_scored_entries(spark, *groups: tuple[int, dict]):
    return make_dataframe(
        spark, "scored_entries", [row for count, row in groups for _ in range(count)]
    )


def make_entries_from_confusion_matrix(spark, tp: int, fp: int, fn: int, tn: int):
    cells = zip((tp, fp, fn, tn), ((1, 1), (0, 1), (1, 0), (0, 0)), strict=True)
    return make_scored_entries(
        spark,
        *(
            (count, {"target": target, "target_prediction": prediction})
            for count, (target, prediction) in cells
        ),
    )


def test_agreement_metrics_and_report_match_known_confusion_matrix(spark):
    scored_df = make_entries_from_confusion_matrix(spark, tp=3, fp=2, fn=1, tn=4)
    assert metrics.compute_agreement_metrics(scored_df).first()[-3:] == pytest.approx(
        (0.7, 0.4, 0.408248), abs=1e-6
    )
    report = {
        row.label: row[2:]
        for row in metrics.build_classification_report(scored_df).collect()
    }
    assert report["0"] == pytest.approx((0.8, 0.666667, 0.727273, 6), abs=1e-6)
    assert report["1"] == pytest.approx((0.6, 0.75, 0.666667, 4), abs=1e-6)
    assert report["macro avg"] == pytest.approx((0.7, 0.708333, 0.696970, 10), abs=1e-6)
    assert report["weighted avg"] == pytest.approx((0.72, 0.7, 0.703030, 10), abs=1e-6)


def test_agreement_metrics_avoid_overflow_and_handle_degenerate_matrices(spark):
    trillion = 10**12
    matrices = [
        (3 * trillion, 2 * trillion, trillion, 4 * trillion),
        (3 * trillion, 6 * trillion + 6, trillion, 2 * trillion + 2),
        (0, 0, 0, 5),
    ]
    large_counts, chance_level, single_class = metrics.with_agreement_metrics(
        spark.createDataFrame(matrices, "tp long, fp long, fn long, tn long")
    ).collect()
    assert (large_counts.kappa, large_counts.mcc) == pytest.approx(
        (0.4, 0.408248), abs=1e-6
    )
    assert (chance_level.kappa, chance_level.mcc) == (0, 0)
    assert (single_class.accuracy, single_class.kappa, single_class.mcc) == (1, None, 0)


def test_focal_parameters_depend_on_class_balance(spark):
    # For a 5:1 class ratio, the floating-point quotient of the frequencies is slightly above 5.
    expected = {
        (2, 1): (2 / 3, 1),
        (3, 1): (0.75, 2),
        (1, 3): (0.25, 2),
        (5, 1): (5 / 6, 3),
        (19, 1): (0.9, 4),
        (0, 4): (0.1, 1),
    }
    groups = [
        (class_counts[target], {"model_name": str(class_counts), "target": target})
        for class_counts in expected
        for target in (0, 1)
    ]
    result_rows = labels.compute_focal_parameters(
        make_scored_entries(spark, *groups), ["model_name"]
    ).collect()
    actual = {row.model_name: (row.alpha, row.gamma) for row in result_rows}
    assert actual == {
        str(class_counts): parameters for class_counts, parameters in expected.items()
    }


def test_focal_loss_matches_known_values_and_clips_zero_probability(spark):
    scored_df = make_scored_entries(
        spark,
        (1, {"target": 1, "probability": 0.8}),
        (3, {"target": 0, "probability": 0.4}),
        (1, {"model_name": "sure", "target": 1, "probability": 0.0}),
    )
    losses = {
        row.model_name: row.loss_sum
        for row in metrics.compute_focal_loss(scored_df).collect()
    }
    assert losses == pytest.approx(
        {"model": 0.006694 + 3 * 0.020433, "sure": -0.1 * np.log(1e-15)}, abs=1e-5
    )
    zero_gamma_result = metrics.compute_focal_loss(
        scored_df.where("model_name = 'model'"), alpha=0.5, gamma=0
    ).first()
    assert zero_gamma_result.loss_mean == pytest.approx(
        -np.log([0.8, 0.6, 0.6, 0.6]).mean() / 2
    )


def test_threshold_sweep_classifies_boundary_probabilities(spark):
    probabilities = [
        float(np.nextafter(pct / 100, toward))
        for pct in range(101)
        for toward in (0, pct / 100, 1)
    ]
    sweep_df = metrics.sweep_thresholds(
        make_scored_entries(
            spark, *((1, {"target": 1, "probability": p}) for p in probabilities)
        )
    )
    expected = {pct: sum(p > pct / 100 for p in probabilities) for pct in range(101)}
    assert dict(sweep_df.select("threshold_pct", "tp").collect()) == expected


@pytest.mark.usefixtures("eager_splitting")
def test_auc_equals_fraction_of_concordant_pairs(spark):
    rng = np.random.default_rng(0)
    positives = rng.integers(20, 100, 80) / 100
    negatives = rng.integers(0, 80, 120) / 100
    groups = [(1, {"target": 1, "probability": p}) for p in positives]
    groups += [(1, {"target": 0, "probability": p}) for p in negatives]
    groups.append((2, {"model_name": "one class", "target": 1, "probability": 0.5}))
    expected = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)]
    )
    auc_df = metrics.compute_roc_auc(
        make_scored_entries(spark, *groups), {"auc": "probability"}
    ).select("model_name", "auc")
    assert dict(auc_df.collect()) == {
        "model": pytest.approx(expected),
        "one class": None,
    }


def test_confidence_intervals_approximate_reference_bootstrap_and_are_deterministic(
    spark, medium_dir
):
    confusion_counts = defaultdict(lambda: defaultdict(lambda: np.zeros(4)))
    for row in read_rows(medium_dir, "scored_entries"):
        race_key = tuple(row[name] for name in RACE_KEY)
        if None not in (*race_key, row["target"], row["target_prediction"]):
            confusion_counts[row["model_name"]][race_key][
                2 * row["target"] + row["target_prediction"]
            ] += 1

    intervals = sorted(
        evaluation.metric_confidence_intervals(spark, medium_dir).collect()
    )
    assert intervals == sorted(
        evaluation.metric_confidence_intervals(spark, medium_dir).collect()
    )
    assert {row.model_name: row.races for row in intervals} == {
        name: len(races) for name, races in confusion_counts.items()
    }
    for row in intervals:
        bootstrap_weights = np.random.default_rng(1).multinomial(
            row.races, np.full(row.races, 1 / row.races), 20_000
        )
        tn, fp, fn, tp = (
            np.vstack([np.ones(row.races), bootstrap_weights])
            @ np.array(list(confusion_counts[row.model_name].values()))
        ).T
        mcc_denominator = np.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        metric_values = {
            "accuracy": (tp + tn) / (tp + fp + fn + tn),
            "mcc": (tp * tn - fp * fn) / np.maximum(mcc_denominator, 1),
        }
        for name, values in metric_values.items():
            low, high = np.quantile(values[1:], [0.025, 0.975])
            assert row[name] == pytest.approx(values[0])
            assert (row[f"{name}_low"], row[f"{name}_high"]) == pytest.approx(
                (low, high), abs=0.1 * (high - low)
            )


def test_approx_feature_quantiles_are_within_rank_tolerance(spark, medium_dir):
    cells_pdf = (
        run_reference_query("training_cells", medium_dir)
        .select(["split", "feature", "number"])
        .drop_null()
        .to_pandas()
    )
    values_by_group = {
        key: group.to_numpy()
        for key, group in cells_pdf.groupby(["split", "feature"]).number
    }
    result_rows = features.approx_feature_quantiles(spark, medium_dir).collect()
    assert len(result_rows) == 7 * len(values_by_group)
    for row in result_rows:
        values = values_by_group[row.split, row.feature]
        quantile = row.percent / 100
        assert row.samples == len(values) and row.estimate in values
        assert (
            np.mean(values < row.estimate) - 0.005
            <= quantile
            <= np.mean(values <= row.estimate) + 0.005
        )


def test_approx_distinct_participants_are_within_five_percent(spark, medium_dir):
    exact_counts = run_sql(
        """SELECT ['track_season', 'track', 'season', 'all'][grouping(track_code, season) + 1], track_code, season,
               count(*), count(DISTINCT horse_name), count(DISTINCT trainer_first_name || ' ' || trainer_last_name),
               count(DISTINCT jockey_full_name), count(DISTINCT owner_full_name)
           FROM (SELECT *, year(race_date) AS season FROM race_entries)
           WHERE season IS NOT NULL AND track_code IS NOT NULL AND race_number IS NOT NULL
           GROUP BY CUBE (track_code, season)""",
        medium_dir,
    )
    exact_rows = zip(*exact_counts.to_pydict().values(), strict=True)
    expected = {row[:4]: pytest.approx(row[4:], rel=0.05, abs=3) for row in exact_rows}
    assert {
        row[:4]: row[4:]
        for row in form.approx_distinct_participants(spark, medium_dir).collect()
    } == expected
