"""Score document quality with Bradley-Terry pairwise ranking.

A document's raw score (`merit`) is linear in features of its full text. The probability that one document is
preferred to another is the sigmoid of their raw score difference, so the weights are fitted with logistic loss
on feature differences. Pairwise ranking has no absolute zero point, so the rejection threshold is set at a
quantile of the raw scores of all documents.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from formline.llm.blocks import make_block_udf
from formline.llm.learning import (
    MAX_TRAINING_DOCUMENTS,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from formline.llm.words import (
    TokenizedTexts,
    counts_to_segment_ids,
    compute_ngram_hashes,
)

# The score at the cutoff quantile. Documents scoring at or above it are kept.
QUALITY_THRESHOLD = 0.3

PAIRS_PER_DOCUMENT = 8

# ASCII character classes used for the character ratio features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",",
    "!?",
    "\n",
    "#$%&*+<=>@\\^_`|~{}[]",
    "\"'():;/-",
)

_REPETITION_NGRAM_SIZES = (1, 2, 3, 8)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + len(_REPETITION_NGRAM_SIZES) + 7

# Knot quantiles for the piecewise-linear encoding, which lets the model penalise both low and high feature values.
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.98, 1)

# Histogram bin width for raw scores. The encoding bounds the raw score, and therefore the number of bins.
_RAW_SCORE_STEP = 0.002


@dataclass(frozen=True)
class QualityRanker:
    """A fitted quality ranking model.

    Attributes:
        knots: Knots of the piecewise-linear encoding, with one column per feature.
        weights: The weight of each linear segment.
        calibration: Intercept and slope that map a raw score to the log odds of label 1.
    """

    knots: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def score(self, docs: DataFrame, reject_share: float | None = None) -> DataFrame:
        """Score documents on their full text and flag the lowest-scoring ones for rejection.

        Null and empty texts are scored with all-zero features. Identical texts get identical scores, and tied
        documents are all kept or all rejected, whichever comes closer to `reject_share`.

        Args:
            docs: Rows with `text`.
            reject_share: The raw score quantile to use as the cutoff. Defaults to the fraction of these
                documents that the calibration expects to have label 0.

        Returns:
            The input rows with `merit` (the raw score), `score` (its sigmoid, shifted to equal
            `QUALITY_THRESHOLD` at the cutoff) and `predicted` (1 at or above the threshold, otherwise 0).
        """
        with_raw_scores = docs.withColumn(
            "merit", make_block_udf(self._merits, "double")("text")
        )
        odds_against = (
            exp(self._cut(with_raw_scores, reject_share) - col("merit"))
            * (1 - QUALITY_THRESHOLD)
            / QUALITY_THRESHOLD
        )
        scored = with_raw_scores.withColumn("score", 1 / (1 + odds_against))
        return scored.withColumn(
            "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
        )

    def _merits(self, texts: pa.Array) -> np.ndarray:
        return (
            _encode_piecewise_linear(extract_text_features(texts), self.knots)
            * self.weights
        ).sum(axis=1)

    def _cut(self, scored: DataFrame, reject_share: float | None) -> float:
        """Estimate the raw score cutoff from a histogram of all documents, midway between two non-empty bins."""
        histogram = sorted(
            scored.groupBy(F.round(col("merit") / _RAW_SCORE_STEP)).count().collect()
        )
        if not histogram:
            return 0.0
        bins, counts = np.array(histogram).T
        raw_scores = bins * _RAW_SCORE_STEP
        if reject_share is None:
            reject_share = np.average(
                sigmoid(-self.calibration[0] - self.calibration[1] * raw_scores),
                weights=counts,
            )
        rejected_counts = np.append(0, counts.cumsum())
        cutoffs = np.concatenate(
            [
                raw_scores[:1] - 1,
                (raw_scores[:-1] + raw_scores[1:]) / 2,
                raw_scores[-1:] + 1,
            ]
        )
        return float(
            cutoffs[np.abs(rejected_counts - reject_share * counts.sum()).argmin()]
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    pairs_per_document: int = PAIRS_PER_DOCUMENT,
) -> QualityRanker:
    """Fit a ranker that prefers documents with label 1 to documents with label 0.

    With fewer than two distinct labels there are no training pairs, and all documents get the same raw score.

    Args:
        docs: Rows with `doc_id` and `text`.
        labels: Rows with `doc_id` and `label`. See `sample_labelled_documents` for edge cases.
        max_documents: Upper bound on the size of the labelled training sample.
        pairs_per_document: Number of pairs to sample per document in the majority class.
    """
    features_udf = make_block_udf(
        lambda texts: extract_text_features(texts).tolist(), "array<double>"
    )
    sample = sample_labelled_documents(docs, labels, max_documents).select(
        "doc_id", "label", features_udf("text").alias("measures")
    )
    table = sample.toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["measures"]).to_numpy().reshape(-1, _NUM_FEATURES)
    targets = table["label"].to_numpy()
    knots = np.quantile(
        features if len(features) else np.zeros((1, _NUM_FEATURES)),
        _KNOT_QUANTILES,
        axis=0,
    )

    inputs = _encode_piecewise_linear(features, knots)
    positive_idx, negative_idx = sample_preference_pairs(targets, pairs_per_document)
    weights = fit_logistic(
        inputs[positive_idx] - inputs[negative_idx],
        np.ones(len(positive_idx)),
        penalty=1.0,
    )
    calibration = fit_logistic(
        np.column_stack([np.ones(len(inputs)), inputs @ weights]), targets, penalty=0.01
    )
    return QualityRanker(knots, weights, calibration)


def sample_preference_pairs(
    labels: np.ndarray, pairs_per_document: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample paired positive and negative indices, using each document in a class about equally often."""
    class_indices = [np.flatnonzero(labels == label) for label in (1, 0)]
    rng = np.random.default_rng(0)
    num_pairs = (
        pairs_per_document * max(map(len, class_indices))
        if all(map(len, class_indices))
        else 0
    )
    positive_idx, negative_idx = (
        rng.permutation(np.resize(indices, num_pairs)) for indices in class_indices
    )
    return positive_idx, negative_idx


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, covering length, character classes, word lengths and repetition."""
    words = TokenizedTexts(texts)
    text_ids = counts_to_segment_ids(words.counts)
    lengths = words.ends - words.starts
    hashes = words.hashes()

    def average_per_word(
        segment_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(segment_ids, weights, minlength=len(texts)) / np.maximum(
            words.counts, 1
        )

    is_consecutive_duplicate = (hashes[1:] == hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    ratios = [
        *_compute_character_ratios(words),
        *(
            average_per_word(_find_repeated_ngrams(hashes, text_ids, ngram_size))
            for ngram_size in _REPETITION_NGRAM_SIZES
        ),
        average_per_word(text_ids[1:][is_consecutive_duplicate]),
        *(
            average_per_word(text_ids[mask])
            for mask in (lengths == 1, lengths <= 3, lengths >= 10, lengths >= 25)
        ),
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(average_per_word(text_ids, lengths)),
            *np.sqrt(ratios),
        ]
    )


def _compute_character_ratios(words: TokenizedTexts) -> np.ndarray:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, start=1):
        class_lookup[list(characters.encode())] = class_id
    class_ids = np.frombuffer(words.data.translate(class_lookup.tobytes()), np.uint8)
    positions = np.flatnonzero(class_ids)
    counts = np.zeros((len(_CHARACTER_CLASSES), len(words.counts)))
    np.add.at(
        counts,
        (
            class_ids[positions] - 1,
            np.searchsorted(words.text_starts, positions, side="right") - 1,
        ),
        1,
    )
    return counts / np.diff(words.text_starts)


def _find_repeated_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the text index of each n-gram that repeats an earlier one in the same text."""
    ngram_hashes = compute_ngram_hashes(hashes, ngram_size)
    is_within_text = text_ids[: len(ngram_hashes)] == text_ids[ngram_size - 1 :]
    keys = np.sort(
        (
            text_ids[: len(ngram_hashes)] << 40
            | (ngram_hashes >> np.uint64(24)).view(np.int64)
        )[is_within_text]
    )
    return keys[1:][keys[1:] == keys[:-1]] >> 40


def _encode_piecewise_linear(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Clip and scale each feature to [0, 1] within each knot interval. Narrow intervals saturate below 1."""
    widths = np.diff(knots, axis=0)
    encoded = np.clip(features[:, None, :] - knots[:-1], 0, widths) / np.maximum(
        widths, 0.05
    )
    return encoded.reshape(len(features), widths.size)
