"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes and a small Hamming distance. Set sizes are therefore split into bands, and for
each band the shingle domain is hash-partitioned into groups of a few parts each. A signature hashes the
elements of a set that fall in one subset of one group's parts. All subsets that omit a given number of parts
are enumerated. Two sets that differ in at most that many elements of a group share one of its signatures,
and there are enough groups that similar sets cannot exceed that limit in all of them.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

from formline.llm.words import (
    TokenizedTexts,
    combine,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    compute_ngram_hashes,
)

_MAX_SET_SIZE = 2**31


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the count per text.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle forms a
    single shingle.
    """
    words = TokenizedTexts(texts, lower_ascii=True)
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingle_counts = np.maximum(words.counts + padding - shingle_words + 1, 0)
    shingles = compute_ngram_hashes(word_hashes, shingle_words)[
        concat_ranges(counts_to_offsets(words.counts + padding)[:-1], shingle_counts)
    ]
    for text_shingles in np.split(shingles, counts_to_offsets(shingle_counts)[1:-1]):
        text_shingles.sort()
    row_indices = counts_to_segment_ids(shingle_counts)
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = (shingles[1:] != shingles[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return shingles[is_first_occurrence], np.bincount(
        row_indices[is_first_occurrence], minlength=len(shingle_counts)
    )


@dataclass(frozen=True)
class PartEnum:
    """A PartEnum signature scheme.

    `parts`, `omitted` and `slack` trade off signature count against candidate count and never cause false negatives.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two sets to be linked.
        parts: Number of parts per group.
        omitted: Number of a group's parts that each signature omits.
        slack: Multiplier on the number of groups needed to guarantee one shared signature. Similar sets then
            share several, so each can skip its most frequent signatures, which come from boilerplate.
    """

    shingle_words: int
    threshold: Fraction
    parts: int = 3
    omitted: int = 1
    slack: float = 1.2

    def __post_init__(self):
        if not (self.shingle_words > 0 and 0 < self.threshold <= 1):
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        if not (0 <= self.omitted < self.parts and self.slack >= 1):
            raise ValueError(
                "A signature needs a part, and the slack must be at least 1"
            )

    def links(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair of sets meets the Jaccard threshold, using exact integer arithmetic."""
        return (
            intersection_size * self.threshold.denominator
            >= (size + other_size - intersection_size) * self.threshold.numerator
        )

    def bands(self, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """Assign each non-empty set to its own size band, then the one below. Pairs match in the smaller set's band.

        Returns:
            The columns `row` (the set index), `band`, the band's `groups` and `signatures` counts, and
            `must_share` (the minimum number of signatures shared with any similar set in that band).
        """
        rows = np.flatnonzero(sizes)
        upper_bounds = self._band_tops()
        primary_bands = np.searchsorted(upper_bounds, sizes[rows])
        bands = np.concatenate([primary_bands, primary_bands - 1])
        max_match_sizes = np.concatenate(
            [self._largest_partner(sizes[rows]), upper_bounds[primary_bands - 1]]
        )
        rows = np.tile(rows, 2)
        max_band_distance = self._distance(
            upper_bounds, self._largest_partner(upper_bounds)
        )[bands]
        group_counts = np.ceil(
            self.slack * (max_band_distance + 1) / (self.omitted + 1)
        ).astype(np.int64)
        max_distance = np.minimum(
            self._distance(sizes[rows], max_match_sizes), max_band_distance
        )
        return {
            "row": rows,
            "band": bands,
            "groups": group_counts,
            "signatures": group_counts * comb(self.parts, self.omitted),
            # Two sets that differ in d elements of a group share at least `omitted + 1 - d` of its signatures.
            "must_share": group_counts * (self.omitted + 1) - max_distance,
        }

    def signatures(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute each text's signatures for both of its `bands`.

        Returns:
            The columns `row` (the text index), `band`, `signature` and `needed` (the prefix filter length). Under
            any global ordering of signatures, two similar sets share one that is among the first `needed` of both.
        """
        shingles, sizes = compute_shingle_sets(texts, self.shingle_words)
        bands = self.bands(sizes)
        shingles = np.tile(shingles, 2)
        part_counts = bands["groups"] * self.parts
        shingle_segment_ids = counts_to_segment_ids(sizes[bands["row"]])
        part_indices = counts_to_offsets(part_counts)[shingle_segment_ids] + (
            shingles % part_counts.astype(np.uint64)[shingle_segment_ids]
        ).astype(np.int64)
        part_hashes = np.zeros(part_counts.sum(), np.uint64)
        np.add.at(part_hashes, part_indices, shingles)

        subsets = np.array(
            list(combinations(range(self.parts), self.parts - self.omitted))
        )
        projections = (
            part_hashes.reshape(-1, self.parts)[:, subsets].sum(axis=2).ravel()
        )
        slot_ids = concat_ranges(bands["band"] << 40, bands["signatures"])
        signature_segment_ids = counts_to_segment_ids(bands["signatures"])
        return {
            "row": bands["row"][signature_segment_ids],
            "band": bands["band"][signature_segment_ids],
            "signature": combine(slot_ids.astype(np.uint64), projections).view(
                np.int64
            ),
            "needed": (bands["signatures"] - bands["must_share"] + 1)[
                signature_segment_ids
            ],
        }

    def _band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets fall in the same band or in adjacent bands."""
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                max(
                    self._largest_partner(upper_bounds[-1] + 1),
                    upper_bounds[-1] * 21 // 20,
                )
            )
        return np.array(upper_bounds)

    def _largest_partner(self, size):
        return size * self.threshold.denominator // self.threshold.numerator

    def _distance(self, size, other_size):
        """Return the maximum Hamming distance (symmetric difference size) between similar sets of these sizes."""
        max_distance_ratio = (1 - self.threshold) / (1 + self.threshold)
        return (
            (size + other_size)
            * max_distance_ratio.numerator
            // max_distance_ratio.denominator
        )
