"""A word-level suffix array over one shard of documents, with vectorized search for test suffixes."""

from collections.abc import Iterator
from itertools import count

import numpy as np

from formline.llm.words import counts_to_offsets, concat_ranges

# Sentinel for the end of a test text and for test words that do not occur in the shard.
NO_WORD = -1

# Maximum number of occurrences expanded per batch. A batch can exceed it by the occurrences of one suffix.
_OCCURRENCE_BATCH_SIZE = 1 << 20


class SuffixArray:
    """Suffix array of a token sequence, built by prefix doubling (Manber and Myers, 1993).

    Args:
        tokens: Non-negative token ids. Each document ends with a unique terminator id.
        depth: Maximum pattern length. Suffixes with a longer common prefix are left in arbitrary order.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens = tokens
        self.order = np.argsort(tokens)
        rank = np.empty_like(self.order)
        tied = np.arange(len(tokens))
        keys, prefix_length = tokens[self.order], 1
        while len(tied) and prefix_length < depth:
            is_group_start = np.diff(keys, prepend=-1) != 0
            rank[self.order[tied]] = np.maximum.accumulate(
                np.where(is_group_start, tied, 0)
            )
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            suffixes = self.order[tied]
            keys = rank[suffixes] * len(tokens) + rank[suffixes + prefix_length]
            key_order = np.argsort(keys)
            self.order[tied], keys, prefix_length = (
                suffixes[key_order],
                keys[key_order],
                2 * prefix_length,
            )

    def maximal_matches(
        self, test_tokens: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Find the matches of the test suffixes that cannot be extended in either direction.

        Args:
            test_tokens: Token ids of the test texts, with `NO_WORD` after each text.
            starts: Start positions in `test_tokens` of the suffixes to search for.
            min_lengths: Minimum match length for each suffix.

        Returns:
            An array with three rows: each match's index into `starts`, position in `self.tokens` and length.
        """
        matches = [np.empty((3, 0), np.int64)]
        active = np.arange(len(starts))
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.tokens))
        for depth in count():
            if not len(active):
                return np.concatenate(matches, axis=1)
            target_tokens = test_tokens[starts[active] + depth]
            next_low = self._bisect(low, high, depth, target_tokens)
            next_high = self._bisect(next_low, high, depth, target_tokens + 1)
            ending = np.flatnonzero(
                (depth >= min_lengths[active]) & (next_high - next_low < high - low)
            )
            for range_start, range_end in ((low, next_low), (next_high, high)):
                for suffixes, positions in self._occurrences(
                    active[ending], range_start[ending], range_end[ending]
                ):
                    is_maximal = (
                        self.tokens[positions - 1] != test_tokens[starts[suffixes] - 1]
                    )
                    matches.append(
                        np.stack([suffixes, positions, np.full_like(suffixes, depth)])[
                            :, is_maximal
                        ]
                    )
            still_matching = next_low < next_high
            active = active[still_matching]
            low = next_low[still_matching]
            high = next_high[still_matching]

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target_tokens: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose token at `depth` is at least the target.

        The suffixes within a range must share their first `depth` tokens.
        """
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[middle] + depth] < target_tokens[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low

    def _occurrences(
        self, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each test suffix paired with every position in its range, in bounded batches."""
        if len(suffixes):
            counts = high - low
            split_points = (
                np.flatnonzero(
                    np.diff(counts_to_offsets(counts)[1:] // _OCCURRENCE_BATCH_SIZE)
                )
                + 1
            )
            for batch in np.split(np.arange(len(suffixes)), split_points):
                yield np.repeat(suffixes[batch], counts[batch]), self.order[
                    concat_ranges(low[batch], counts[batch])
                ]
