"""Evaluate classifiers and experiments on held-out races against a betting-odds baseline."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from formline.functions.expressions import with_expressions
from formline.functions.racing import label
from formline.models import vectors
from formline.plans import metrics
from formline.plans.features import TrainingTable
from formline.queries import models, streams
from formline.queries.dataset import leak_free_history, stored_training_table
from formline.schema import RACE_KEY
from tests.support import auc, run_reference_query


@pytest.fixture(scope="module")
def history(spark, medium_dir):
    return leak_free_history(spark, medium_dir)


@pytest.fixture(scope="module")
def table(history) -> TrainingTable:
    return stored_training_table(history)


@pytest.fixture(scope="module")
def win_table(table) -> TrainingTable:
    return replace(table, rows=with_expressions(table.rows, target=label("win")))


@pytest.fixture(scope="module")
def local(table) -> pd.DataFrame:
    return to_indexed_pandas(table.rows)


@pytest.fixture
def run(spark, medium_dir, history, table, win_table, monkeypatch):
    """Return a function that runs a query on the medium dataset, reusing the prebuilt tables."""
    tables = {"place": table, "win": win_table}
    for module in (models, streams):
        monkeypatch.setattr(module, "leak_free_history", lambda *_: history)
        monkeypatch.setattr(
            module,
            "stored_training_table",
            lambda _, target_type="place": tables[target_type],
        )
    return lambda query, index_column="entry_id": to_indexed_pandas(
        query(spark, medium_dir), index_column
    )


def to_indexed_pandas(df, index_column: str = "entry_id") -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(index_column).sort_index()


def compute_market_auc(pdf: pd.DataFrame) -> float:
    return auc(pdf.target, -pdf.rank_in_odds.abs())


def assert_beats_market_baseline(
    scored_pdf: pd.DataFrame, dataset_pdf: pd.DataFrame
) -> None:
    eval_pdf = dataset_pdf[dataset_pdf.split == "eval"]
    assert scored_pdf.probability.between(0, 1).all()
    assert scored_pdf.target_prediction.equals(
        (scored_pdf.probability > 0.5).astype("int64")
    )
    assert auc(
        eval_pdf.target, scored_pdf.probability[eval_pdf.index]
    ) > compute_market_auc(eval_pdf)
    assert eval_pdf.target.corr(scored_pdf.target_prediction) > 0.3


def test_linear_classifier_beats_market_baseline(run, local):
    scored_pdf = run(models.train_classifier)
    assert scored_pdf.index.equals(local.index[local.split != "train"])
    assert_beats_market_baseline(scored_pdf, local)


def test_full_pipeline_scores_all_eval_and_card_rows(run, local, medium_dir):
    scored_pdf = run(models.train_evaluate_score, "source_id")
    assert_beats_market_baseline(scored_pdf[scored_pdf.source == "eval"], local)
    cards_pdf = scored_pdf[scored_pdf.source == "card"]
    assert list(cards_pdf.index) == sorted(
        run_reference_query("card_runners", medium_dir)["card_row_id"].to_pylist()
    )
    assert cards_pdf.target.isna().all() and cards_pdf.probability.between(0, 1).all()


def test_stacked_classifier_auc_is_comparable_to_best_base_learner(run, local):
    scored_pdf = run(models.stacked_classifier)
    assert_beats_market_baseline(scored_pdf, local)
    base_aucs = [
        auc(scored_pdf.target, scored_pdf[f"probability_{i}"]) for i in (1, 2, 3)
    ]
    assert len(set(base_aucs)) == 3
    assert auc(scored_pdf.target, scored_pdf.probability) > max(base_aucs) - 0.01


def test_feature_scaling_and_encoding_are_fit_on_train_split(
    run, table, local, monkeypatch
):
    # Set the limit below the number of race types to exercise both categorical encoding paths.
    monkeypatch.setattr(vectors, "MAX_LISTED", 6)
    unseen_category_table = replace(
        table,
        rows=with_expressions(
            table.rows, race_type="if(split = 'eval', 'Novel', race_type)"
        ),
    )
    input_pdf = local.assign(
        race_type=local.race_type.mask(local.split == "eval", "Novel")
    )
    monkeypatch.setattr(
        models, "stored_training_table", lambda _: unseen_category_table
    )
    result_pdf = run(models.feature_vectors)

    continuous_pdf = input_pdf[sorted(table.roles.continuous)]
    is_train = input_pdf.split == "train"
    z_scores = (continuous_pdf - continuous_pdf[is_train].mean()) / continuous_pdf[
        is_train
    ].std(ddof=0).replace(0, np.inf)
    np.testing.assert_allclose(np.stack(result_pdf.continuous), z_scores, atol=1e-9)
    for name, codes in zip(
        sorted(table.roles.categorical), np.stack(result_pdf.categorical).T, strict=True
    ):
        vocabulary = {
            value: code
            for code, value in enumerate(
                sorted(input_pdf[name][is_train].dropna().unique()), start=1
            )
        }
        assert list(codes) == [vocabulary.get(value, 0) for value in input_pdf[name]]


def test_walk_forward_backtest_trains_on_earlier_folds_only(run, local):
    scored_pdf = run(models.walk_forward_backtest)
    race_ordinals = local.groupby(list(RACE_KEY)).ngroup()
    folds = race_ordinals * 5 // (race_ordinals.max() + 1)
    assert scored_pdf.fold.equals(folds[folds > 0])
    for fold, fold_pdf in scored_pdf.groupby("fold"):
        assert set(fold_pdf.train_rows) == {local.target[folds < fold].count()}
        assert auc(fold_pdf.target, fold_pdf.probability) > compute_market_auc(
            local[folds == fold]
        )


def test_ablation_beats_market_baseline_once_horse_features_are_added(run, local):
    ablation_pdf = run(models.feature_block_ablation, "step")
    validation_pdf = local[local.split == "validation"]
    assert list(ablation_pdf.inputs) == [14, 22, 70, 102, 190]
    assert set(ablation_pdf.validation_rows) == {validation_pdf.target.count()}
    assert (
        ablation_pdf.auc[1]
        < compute_market_auc(validation_pdf)
        < ablation_pdf.auc.loc[2:].min()
    )


def test_win_probabilities_sum_to_one_and_beat_uniform_baseline(run, local):
    scored_pdf = run(models.race_win_probabilities)
    probabilities_by_race = scored_pdf.groupby(list(RACE_KEY)).win_probability
    winners_pdf = scored_pdf[scored_pdf.target == 1]
    np.testing.assert_allclose(probabilities_by_race.sum(), 1, atol=1e-12)
    np.testing.assert_array_equal(
        scored_pdf.pick_rank,
        probabilities_by_race.rank(method="first", ascending=False),
    )
    np.testing.assert_allclose(
        scored_pdf.expected_return,
        scored_pdf.win_probability * (scored_pdf.dollar_odds + 1),
    )
    assert (
        np.log(winners_pdf.win_probability * local.field_size[winners_pdf.index]).mean()
        > 0.1
    )
