"""Compression-based toxicity classifier, with one zstandard dictionary each for toxic and non-toxic text.

Every window of a document is compressed with both dictionaries. A window that compresses better with the toxic
dictionary is evidence of toxicity. Most words in a toxic document are non-toxic, so windows are single words to
avoid diluting the signal, and the toxic dictionary is trained only on discriminative windows.

Two thresholds are calibrated out of fold: which pairs of compressed lengths count as evidence, and how much
evidence is needed to classify a document of a given length as toxic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from formline.functions.expressions import with_expressions, aliased_columns
from formline.llm.blocks import as_bytes, make_block_udf, map_blocks
from formline.llm.learning import (
    MAX_TRAINING_DOCUMENTS,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from formline.llm.partenum import compute_shingle_sets
from formline.llm.steps import materialize_to_scratch
from formline.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    counts_to_offsets,
    counts_to_segment_ids,
)
from formline.sources.scratch import scratch_scope

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_WINDOWS = 300_000

_NUM_FOLDS = 4
_WINDOW_BYTES = 32
_PASSAGE_WINDOWS = 200

# A window is discriminative if it, or its prefix of one of these lengths, occurs mostly in toxic documents,
# with a log-likelihood ratio too high to arise by chance among roughly 100,000 prefixes.
_STEM_BYTES = (3, 4, 5, 6, 7, 8, _WINDOW_BYTES)
_MIN_TOXIC_SHARE = 0.6
_MIN_LOG_LIKELIHOOD = 13

_DICTIONARY_BYTES = 110_000
_DICTIONARY_WINDOWS = 12_000

# Zstandard stores input raw unless compression saves a few bytes. This padding ensures it does, at a constant cost.
_WINDOW_TEMPLATE = b"\0" * 24 + b" %b " + b"\1" * 12

# Side of the square outcome grid: a window's length under the toxic dictionary by the bytes that dictionary saves.
_SIDE = 16

# Evidence levels: the minimum likelihood ratio of an outcome in toxic versus non-toxic documents.
_LIKELIHOOD_RATIO_THRESHOLDS = (3, 10, 30, 100)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries trained on toxic and non-toxic text."""

    toxic: bytes
    ordinary: bytes

    def outcomes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the compression outcome of every window and the window count of each text."""
        windows = _split_into_windows(texts)
        indices, vocabulary = windows.encoded()
        return (
            np.fromiter(
                map(self._outcome, as_bytes(vocabulary)), np.uint8, len(vocabulary)
            )[indices],
            windows.counts,
        )

    @cached_property
    def _outcome(self) -> Callable[[bytes], int]:
        compress_toxic = _make_compressor(self.toxic)
        compress_non_toxic = _make_compressor(self.ordinary)
        min_length = len(compress_toxic(_WINDOW_TEMPLATE % b"")) - 2

        @lru_cache(maxsize=200_000)
        def compute_outcome(window: bytes) -> int:
            length = len(compress_toxic(_WINDOW_TEMPLATE % window))
            bytes_saved = len(compress_non_toxic(_WINDOW_TEMPLATE % window)) - length
            return _SIDE * min(max(length - min_length, 0), _SIDE - 1) + min(
                max(bytes_saved + 4, 0), _SIDE - 1
            )

        return compute_outcome

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary}


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    Attributes:
        dictionaries: The dictionaries used to compress windows.
        ratios: The likelihood ratio of each outcome in toxic versus non-toxic documents.
        weights: The logistic regression weights of the evidence features.
    """

    dictionaries: CompressionDictionaries
    ratios: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add `score`, the probability that the whole `text` is toxic, and `predicted`, 1 at or above the threshold.

        Null or empty texts have no evidence and therefore score low. Identical texts get identical scores.
        """
        scored_df = docs.withColumn(
            "score", make_block_udf(self._chances, "double")("text")
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below the threshold."""
        return docs.filter(make_block_udf(self._chances, "double")("text") < threshold)

    def _chances(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            (
                _build_evidence_features(
                    *self.dictionaries.outcomes(texts), self.ratios
                )
                * self.weights
            ).sum(axis=1)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_windows: int = MAX_TRAINING_WINDOWS,
) -> ToxicityModel:
    """Train and calibrate the dictionaries. Without toxic examples, the model classifies nothing as toxic.

    Duplicates and near-duplicates count as one example, since their words would otherwise be overrepresented.

    Args:
        docs: Rows with `doc_id` and `text`.
        labels: Rows with `doc_id` and `label` (1 for toxic). See `sample_labelled_documents` for edge cases.
        max_documents: The maximum size of the labelled training sample.
        max_windows: The maximum number of distinct windows, most frequent first, used to train the dictionaries.
    """
    with scratch_scope():
        sample_df = materialize_to_scratch(
            _deduplicate_and_assign_folds(
                sample_labelled_documents(docs, labels, max_documents)
            ),
            "toxicity-sample",
        )
        windows, counts = _count_windows(sample_df, max_windows)
        totals = counts.sum(axis=1)
        fold_dicts = [
            _train_dictionaries(windows, totals - counts[:, fold])
            for fold in range(_NUM_FOLDS)
        ]
        ratios = _estimate_likelihood_ratios(sample_df, fold_dicts)
        return ToxicityModel(
            _train_dictionaries(windows, totals),
            ratios,
            _fit_evidence_weights(sample_df, fold_dicts, ratios),
        )


def _split_into_windows(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        texts, NOT_ALPHANUMERIC, lower_ascii=True, max_bytes=_WINDOW_BYTES
    )


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        window_log=18,
        hash_log=17,
        chain_log=18,
        search_log=6,
        min_match=4,
        target_length=_WINDOW_BYTES,
        write_content_size=False,
        write_dict_id=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress


def _deduplicate_and_assign_folds(sample_df: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, which near-duplicates usually share, and assign a `fold`."""

    def compute_min_shingles(texts: pa.Array) -> np.ndarray:
        shingles, sizes = compute_shingle_sets(texts, 5)
        return np.append(shingles.view(np.int64), 0)[
            np.where(sizes > 0, counts_to_offsets(sizes)[:-1], -1)
        ]

    keyed_df = sample_df.withColumn(
        "family", make_block_udf(compute_min_shingles, "bigint")("text")
    )
    deduplicated_df = keyed_df.groupBy("family", "label").agg(
        F.min("text").alias("text")
    )
    repartitioned_df = deduplicated_df.repartition(
        sample_df.sparkSession.sparkContext.defaultParallelism, "text"
    )
    return (
        with_expressions(repartitioned_df, fold=f"pmod(hash(family), {_NUM_FOLDS})")
        .drop("family")
        .sortWithinPartitions("fold")
    )


def _count_windows(
    sample_df: DataFrame, max_windows: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent windows and their document frequencies by fold and label."""

    def count_block(block: pa.RecordBatch) -> dict:
        windows = _split_into_windows(block["text"])
        indices, vocabulary = windows.encoded()
        doc_indices, indices = np.divmod(
            pc.unique(counts_to_segment_ids(windows.counts) << 32 | indices).to_numpy(),
            1 << 32,
        )
        fold_label_ids = (2 * block["fold"].to_numpy() + block["label"].to_numpy())[
            doc_indices
        ]
        counts = np.bincount(
            indices * len(count_cols) + fold_label_ids,
            minlength=len(vocabulary) * len(count_cols),
        )
        return {
            "window": vocabulary.cast(pa.binary()),
            **dict(zip(count_cols, counts.reshape(-1, len(count_cols)).T)),
        }

    count_cols = [
        f"fold_{fold}_label_{label}" for fold in range(_NUM_FOLDS) for label in (0, 1)
    ]
    block_counts_df = map_blocks(
        sample_df,
        count_block,
        ", ".join(["window binary", *(f"{name} bigint" for name in count_cols)]),
    )
    totals_df = block_counts_df.groupBy("window").agg(
        *aliased_columns(**{name: f"int(sum({name}))" for name in count_cols})
    )
    totals_df = materialize_to_scratch(
        totals_df.orderBy(expr(" + ".join(count_cols)).desc(), "window").limit(
            max_windows
        ),
        "windows",
    )
    table = totals_df.toArrow().sort_by("window")
    return table["window"].combine_chunks(), np.column_stack(
        [table[name] for name in count_cols]
    ).reshape(-1, _NUM_FOLDS, 2)


def _train_dictionaries(
    windows: pa.Array, counts: np.ndarray
) -> CompressionDictionaries:
    non_toxic_counts, toxic_counts = counts.T
    base_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    is_discriminative = np.zeros(len(windows), bool)
    for length in _STEM_BYTES:
        stem_ids = (
            pc.binary_slice(windows, 0, length).dictionary_encode().indices.to_numpy()
        )
        toxic_by_stem = np.bincount(stem_ids, toxic_counts)
        non_toxic_by_stem = np.bincount(stem_ids, non_toxic_counts)
        toxic_rate = np.clip(
            toxic_by_stem / np.maximum(toxic_by_stem + non_toxic_by_stem, 1),
            1e-9,
            1 - 1e-9,
        )
        log_likelihood_ratio = toxic_by_stem * np.log(toxic_rate / base_rate)
        log_likelihood_ratio += non_toxic_by_stem * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        is_discriminative |= (
            (toxic_rate >= max(_MIN_TOXIC_SHARE, base_rate))
            & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD)
        )[stem_ids]
    is_discriminative &= toxic_counts >= non_toxic_counts
    return CompressionDictionaries(
        _train_dictionary(windows, toxic_counts * is_discriminative),
        _train_dictionary(windows, non_toxic_counts * ~is_discriminative),
    )


def _train_dictionary(windows: pa.Array, counts: np.ndarray) -> bytes:
    top_indices = np.argsort(-counts, kind="stable")[
        : min(np.count_nonzero(counts), _DICTIONARY_WINDOWS)
    ]
    lines = [
        b" %b " % b" ".join(batch)
        for batch in batched(as_bytes(windows.take(top_indices)), 16)
    ]
    # The trainer requires several samples and rejects samples shorter than 8 bytes.
    samples = [*lines, b" " * 16] * 8
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=200, d=8, split_point=1.0, level=3
    ).as_bytes()


def _compute_out_of_fold_outcomes(
    block: pa.RecordBatch, fold_dicts: Sequence[CompressionDictionaries]
) -> tuple[np.ndarray, ...]:
    """Return outcomes, window counts and labels, using dictionaries trained without each document's fold."""
    fold_blocks = [
        block.filter(pc.equal(block["fold"], fold)) for fold in range(_NUM_FOLDS)
    ]
    fold_results = [
        (*dictionaries.outcomes(rows["text"]), rows["label"].to_numpy())
        for dictionaries, rows in zip(fold_dicts, fold_blocks)
    ]
    return tuple(np.concatenate(arrays) for arrays in zip(*fold_results))


def _estimate_likelihood_ratios(
    sample_df: DataFrame, fold_dicts: Sequence[CompressionDictionaries]
) -> np.ndarray:
    def count_block(block: pa.RecordBatch) -> dict:
        outcomes, counts, labels = _compute_out_of_fold_outcomes(block, fold_dicts)
        cells, cell_counts = np.unique(
            np.repeat(labels, counts) * _SIDE**2 + outcomes, return_counts=True
        )
        return {"cell": cells, "windows": cell_counts}

    counts = np.zeros((2, _SIDE**2))
    block_counts_df = map_blocks(sample_df, count_block, "cell int, windows bigint")
    for cell, num_windows in block_counts_df.groupBy("cell").sum("windows").collect():
        counts.flat[cell] = num_windows
    # Smooth with five pseudo-counts, split by the class priors, so that rare outcomes do not count as evidence.
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    smoothed_non_toxic, smoothed_toxic = counts / priors + 5
    return smoothed_toxic / smoothed_non_toxic


def _build_evidence_features(
    outcomes: np.ndarray, counts: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Build each text's features: intercept, log length, and log total and peak passage hits per evidence level."""
    features = [counts]
    doc_indices = counts_to_segment_ids(counts)
    window_ratios = ratios[outcomes]
    for threshold in _LIKELIHOOD_RATIO_THRESHOLDS:
        positions = np.flatnonzero(window_ratios >= threshold)
        hit_doc_indices = doc_indices[positions]
        padded_positions = positions + hit_doc_indices * _PASSAGE_WINDOWS
        max_passage_hits = np.zeros(len(counts), np.int64)
        np.maximum.at(
            max_passage_hits,
            hit_doc_indices,
            np.searchsorted(padded_positions, padded_positions + _PASSAGE_WINDOWS)
            - np.arange(len(padded_positions)),
        )
        features += [
            np.bincount(hit_doc_indices, minlength=len(counts)),
            max_passage_hits,
        ]
    return np.column_stack([np.ones(len(counts)), *np.log1p(features)])


def _fit_evidence_weights(
    sample_df: DataFrame,
    fold_dicts: Sequence[CompressionDictionaries],
    ratios: np.ndarray,
) -> np.ndarray:
    def build_examples(block: pa.RecordBatch) -> dict:
        outcomes, counts, labels = _compute_out_of_fold_outcomes(block, fold_dicts)
        return {
            "example": np.column_stack(
                [_build_evidence_features(outcomes, counts, ratios), labels]
            ).tolist()
        }

    # Always include an empty, non-toxic example, so that a lack of evidence is never classified as toxic.
    empty_example = [
        *_build_evidence_features(np.zeros(0, np.uint8), np.zeros(1, np.int64), ratios)[
            0
        ],
        0,
    ]
    rows = map_blocks(sample_df, build_examples, "example array<double>").collect()
    examples = np.array([empty_example, *sorted(row.example for row in rows)])
    return fit_logistic(examples[:, :-1], examples[:, -1], penalty=0.1)
