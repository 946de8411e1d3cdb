"""Tokenize blocks of text into flat word arrays and compute n-gram hashes."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from formline.llm.blocks import as_bytes

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The odd multipliers of SplitMix64.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TokenizedTexts:
    """The words of a block of texts, in order. Words longer than `max_bytes`, if set, are split into chunks.

    Attributes:
        data: The concatenated UTF-8 texts, each followed by a space.
        text_starts: The start offset of each text in `data`, followed by the length of `data`.
        starts: The start offset of each word in `data`.
        ends: The exclusive end offset of each word in `data`.
        offsets: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        *,
        lower_ascii: bool = False,
        max_bytes: int = 0
    ):
        encoded_texts = as_bytes(texts)
        data = b" ".join([*encoded_texts, b""])
        self.data = data.lower() if lower_ascii else data
        self.text_starts = counts_to_offsets([len(text) + 1 for text in encoded_texts])
        in_word = np.frombuffer(
            self.data.translate(_build_word_byte_table(separators)), bool
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        if max_bytes:
            boundaries = _split_long_words(boundaries, max_bytes)
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, self.text_starts) // 2
        self.counts = np.diff(self.offsets)
        self._separators = separators

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the vocabulary as bytes."""
        offsets = counts_to_offsets(self.ends - self.starts)
        word_bytes = self.data.translate(None, self._separators)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        indices, vocabulary = self.encoded()
        return np.fromiter(
            map(xxh3_64_intdigest, as_bytes(vocabulary)), np.uint64, len(vocabulary)
        )[indices]


def counts_to_offsets(counts) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of every element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts` and have lengths `counts`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit integers."""
    mixed = left * _GOLDEN + right
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def compute_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete n-gram of `ngram_size` words by combining hashes over doubling spans."""
    return _sliding_reduce(combine, hashes, ngram_size)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's minimum hash by upper 32 bits, taking the first on ties."""
    low_bits_mask = np.uint64(0xFFFFFFFF)
    packed = hashes & ~low_bits_mask | np.arange(len(hashes), dtype=np.uint64)
    return (_sliding_reduce(np.minimum, packed, window_size) & low_bits_mask).astype(
        np.int64
    )


def _sliding_reduce(reduce_fn, values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = reduce_fn(values[:-step], values[step:])
        span = span + step
    return values


def _split_long_words(boundaries: np.ndarray, max_bytes: int) -> np.ndarray:
    """Split words every `max_bytes` by inserting end/start pairs into the alternating start and end offsets."""
    long_word_indices = 2 * np.flatnonzero(
        boundaries[1::2] - boundaries[0::2] > max_bytes
    )
    counts = (
        boundaries[long_word_indices + 1] - boundaries[long_word_indices] - 1
    ) // max_bytes
    split_offsets = np.repeat(
        boundaries[long_word_indices], counts
    ) + max_bytes * concat_ranges(np.ones_like(counts), counts)
    return np.insert(
        boundaries,
        np.repeat(long_word_indices + 1, 2 * counts),
        np.repeat(split_offsets, 2),
    )


def _build_word_byte_table(separators: bytes) -> bytes:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table.tobytes()
