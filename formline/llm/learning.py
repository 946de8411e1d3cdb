"""Shared text classifier utilities: a 20% holdout split, bounded training samples and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from formline.llm.documents import select_keyed_texts

MAX_TRAINING_DOCUMENTS = 10_000

_NEWTON_TOLERANCE = 1e-9


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% test split. Null ids are never held out."""
    return expr("crc32(binary(string(doc_id))) % 5 <=> 0")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return the `doc_id`, `text` and `label` of up to `max_documents` documents, sampled by id hash.

    Labels other than 0 and 1 and labels with a null id are ignored. Conflicting labels resolve to 1. If an id
    has several texts, the first in sort order is used.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    texts = select_keyed_texts(docs).join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimize the summed logistic loss plus an L2 penalty, using damped Newton steps."""
    signs = 2.0 * targets - 1
    weights = np.zeros(features.shape[1])

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signs * (features @ candidate)).sum()
            + penalty / 2 * candidate @ candidate
        )

    while True:
        probabilities = sigmoid(features @ weights)
        current_loss = compute_loss(weights)
        gradient = features.T @ (probabilities - targets) + penalty * weights
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= _NEWTON_TOLERANCE * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
