"""Evaluate the quality ranker and toxicity classifier on held-out documents. The insults are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from formline.llm import queries
from formline.llm.learning import fit_logistic, sample_labelled_documents, sigmoid
from formline.llm.quality import fit_quality, sample_preference_pairs
from formline.llm.tables import read_table, read_training_labels
from formline.llm.toxicity import fit_toxicity
from tests.llm.support import (
    make_documents,
    collect_in_order,
    make_labels,
    generate_words,
)
from tests.support import auc

INSULTS = ["grobnik", "zlurch", "quaxling"]


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_classifies_held_out_documents_accurately(
    spark, large_dir, query, label, threshold
):
    scored = query(spark, large_dir).toArrow().to_pandas()
    assert (
        len(scored) == read_table(spark, large_dir, "documents").count()
        and scored.score.between(0, 1).all()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert list(scored.predicted) == list(scored.score >= threshold)
    holdout = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    # Some low-quality documents are labelled toxic but no longer contain insults, so they cannot be ranked correctly.
    auc_rows = holdout if label == "quality" else holdout[holdout.quality == 1]
    assert auc(auc_rows[label], auc_rows.score) > 0.99
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().min() > 0.9


def test_training_labels_exclude_held_out_documents(spark, small_dir):
    ids = [
        row.doc_id for row in read_training_labels(spark, small_dir, "toxic").collect()
    ]
    assert ids and all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids)


def test_sampling_respects_limit_and_handles_conflicting_or_invalid_labels(spark):
    docs = make_documents(spark, ["b", "a", None, "c", "d"], ids=[1, 1, 2, 3, None])
    rows = [(1, 0), (1, 1), (2, 0), (3, None), (3, 7), (None, 1), (9, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, label int")
    assert sorted(sample_labelled_documents(docs, labels, 10).collect()) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]
    assert sample_labelled_documents(docs, labels, 1).count() == 1


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3)) * [1, 10, 100]
    targets = (features[:, 0] > 0).astype(float)
    weights = fit_logistic(features, targets, penalty=0.1)
    np.testing.assert_allclose(
        features.T @ (sigmoid(features @ weights) - targets) + 0.1 * weights,
        0,
        atol=1e-2,
    )


def test_preference_pairs_sample_documents_evenly_and_require_both_labels():
    winners, losers = sample_preference_pairs(
        np.array([1, 0, 1, 1, 0, 1]), pairs_per_document=3
    )
    assert (sorted(winners), sorted(losers)) == (
        sorted([0, 2, 3, 5] * 3),
        sorted([1, 4] * 6),
    )
    assert not len(sample_preference_pairs(np.array([1, 1]), 3)[0])


def test_rejects_requested_fraction_of_lowest_ranked_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    ranker = fit_quality(docs, read_training_labels(spark, medium_dir, "quality"))
    scored = (
        ranker.score(docs, reject_share=0.4)
        .select("merit", "predicted")
        .toArrow()
        .to_pandas()
    )
    assert scored.predicted.mean() == pytest.approx(0.6, abs=0.01)
    assert (
        scored.merit[scored.predicted == 0].max()
        < scored.merit[scored.predicted == 1].min()
    )


def test_detects_insults_at_end_of_long_text_without_overfitting_to_duplicates(spark):
    rng = random.Random(7)

    def make_text(n_words: int, *extra_words: str) -> str:
        return " ".join([*generate_words(rng, n_words), *extra_words])

    toxic = [
        make_text(rng.randint(20, 400), *rng.choices(INSULTS, k=3)) for _ in range(60)
    ]
    toxic += [make_text(50, *INSULTS, "teapot", "kettle", "saucer")] * 40
    non_toxic = [make_text(rng.randint(20, 400)) for _ in range(200)]
    model = fit_toxicity(
        make_documents(spark, toxic + non_toxic),
        make_labels(spark, [1] * 100 + [0] * 200),
    )
    unseen = [
        make_text(20_000, *INSULTS * 2),
        make_text(20_000),
        make_text(30, "teapot kettle saucer"),
        "ZLURCH, grobnik!",
        None,
    ]
    assert collect_in_order(
        model.score(make_documents(spark, unseen)), "predicted"
    ) == [1, 0, 0, 1, 0]
    assert collect_in_order(
        model.drop_toxic(make_documents(spark, unseen)), "doc_id"
    ) == [1, 2, 4]
