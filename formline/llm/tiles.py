"""Compare texts pairwise within a tile, a bounded set of candidates held in memory by a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from formline.llm.partenum import PartEnum, compute_shingle_sets
from formline.llm.words import counts_to_offsets, concat_ranges


def join_labels(scheme: PartEnum, rows: pa.Table) -> pa.Table:
    """Map each label (`node`) to the first label in its connected component (`neighbour`), ordering seeds first."""
    rows = rows.sort_by([("seed", "descending"), ("label", "ascending")])
    labels = rows["label"].to_numpy()
    _, first_indices, label_codes = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[label_codes]
    for row, similar_rows, _ in _iter_similar_pairs(scheme, rows, roots):
        linked_roots = roots[[row, *similar_rows]]
        roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return pa.table(
        {"node": labels[first_indices], "neighbour": labels[roots[first_indices]]}
    )


def list_links(scheme: PartEnum, rows: pa.Table) -> pa.Table:
    """Return every similar pair as `text_id` (the smaller id), `other_text_id` and `similarity`."""
    rows = rows.sort_by("node")
    nodes = rows["node"].to_numpy()
    links = [(nodes[:0], nodes[:0], np.zeros(0))]
    for row, similar_rows, similarities in _iter_similar_pairs(scheme, rows, nodes):
        links.append(
            (np.full(len(similar_rows), nodes[row]), nodes[similar_rows], similarities)
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*links)],
        ["text_id", "other_text_id", "similarity"],
    )


def _iter_similar_pairs(
    scheme: PartEnum, rows: pa.Table, groups: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each row with its later similar rows and their Jaccard similarities, skipping rows in the same group.

    The caller may merge `groups` in place during iteration to avoid comparisons within the merged groups.
    """
    chunks = rows["chunk"].to_numpy()
    bucket_lists = rows["buckets"].combine_chunks()
    shingles = _PackedSets(
        *compute_shingle_sets(rows["text"].combine_chunks(), scheme.shingle_words)
    )
    buckets = _PackedSets(
        bucket_lists.flatten().to_numpy(), bucket_lists.value_lengths().to_numpy()
    )
    is_single_chunk = rows["low"][0] == rows["high"][0]
    sizes = shingles.sizes
    for row, size in enumerate(sizes[:-1]):
        is_candidate = (groups != groups[row]) & (
            is_single_chunk | (chunks != chunks[row])
        )
        is_candidate &= scheme.links(np.minimum(sizes, size), sizes, size)
        if len(candidates := row + np.flatnonzero(is_candidate[row:])):
            candidates = candidates[buckets.overlaps(row, candidates) > 0]
            shared_counts = shingles.overlaps(row, candidates)
            if (
                is_similar := scheme.links(shared_counts, sizes[candidates], size)
            ).any():
                yield row, candidates[is_similar], (
                    shared_counts / (sizes[candidates] + size - shared_counts)
                )[is_similar]


class _PackedSets:
    """Non-empty sets of numbers stored contiguously in a flat array."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        distinct, self._codes = np.unique(elements, return_inverse=True)
        self.sizes = sizes
        self._offsets = counts_to_offsets(sizes)
        self._marks = np.zeros(len(distinct), bool)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at `row` with each of the sets at `other_rows`."""
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        sizes = self.sizes[other_rows]
        self._marks[row_codes] = True
        is_shared = self._marks[
            self._codes[concat_ranges(self._offsets[other_rows], sizes)]
        ]
        self._marks[row_codes] = False
        return np.add.reduceat(is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64)
