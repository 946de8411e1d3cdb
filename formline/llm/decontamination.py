"""Detect benchmark contamination in training documents using suffix arrays over shards of the training text.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every
suffix of every benchmark item. The corpus is never shuffled. The benchmark is broadcast in blocks of
bounded size, with one pass over the corpus per block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
    struct,
)

from formline.llm.blocks import make_block_udf
from formline.llm.documents import unique_column_name, with_struct_fields
from formline.llm.steps import materialize_to_scratch
from formline.llm.suffix_array import NO_WORD, SuffixArray
from formline.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BENCHMARK_BLOCK_BYTES = 16 << 20

_MATCH_FIELDS = {
    "start": pa.int32(),
    "length": pa.int32(),
    "item_id": pa.string(),
    "item_start": pa.int32(),
}
_SEARCH_RESULT_SCHEMA = "n_words bigint, n_hit bigint, matches array<struct<start: int, length: int, item_id: string, item_start: int>>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the maximal exact matches between each document and the benchmark, and flag contaminated documents.

    A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Null and
    empty texts have no words and match nothing. Duplicate items count once. An item with a null id counts toward
    `n_hit` but is omitted from `item_ids`. Each document is evaluated independently of its id and any duplicates.

    Args:
        docs: DataFrame with a `text` column.
        benchmark: DataFrame with `item_id` and `text` columns.
        window_words: Minimum match length in words. Shorter items must match in full.
        min_hit_percent: Minimum percentage of matched words for a document to be flagged as contaminated.
        block_bytes: Maximum bytes of benchmark text per broadcast. A block may exceed this by one item.

    Returns:
        The input rows with `n_words`, `n_hit` (matched word count), `matches` (`start`, `length`, `item_id` and
        `item_start`, in words, zero-based), `longest_match`, `item_ids` (sorted as strings) and `contaminated`.
    """
    searched_df, result_col = _find_benchmark_matches(
        docs, benchmark, window_words, block_bytes
    )
    search_result = col(result_col)
    matches = array_sort(search_result["matches"])
    output_struct = struct(
        search_result["n_words"].alias("n_words"),
        search_result["n_hit"].alias("n_hit"),
        matches.alias("matches"),
        coalesce(array_max(search_result["matches"]["length"]), lit(0)).alias(
            "longest_match"
        ),
        array_sort(
            array_distinct(array_compact(search_result["matches"]["item_id"]))
        ).alias("item_ids"),
        _is_contaminated(search_result, min_hit_percent).alias("contaminated"),
    )
    return with_struct_fields(searched_df, output_struct).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that `mark_contamination` would flag as contaminated."""
    searched_df, result_col = _find_benchmark_matches(
        docs, benchmark, window_words, block_bytes
    )
    return searched_df.filter(~_is_contaminated(col(result_col), min_hit_percent)).drop(
        result_col
    )


def _is_contaminated(search_result: Column, min_hit_percent: float) -> Column:
    return (search_result["n_hit"] > 0) & (
        100 * search_result["n_hit"] >= min_hit_percent * search_result["n_words"]
    )


class _BenchmarkSuffixIndex:
    """A block of benchmark items encoded as one word code sequence, indexing the suffixes long enough to match."""

    def __init__(self, items: list, window_words: int):
        words = TokenizedTexts(
            pa.array([item.text for item in items], pa.large_string()),
            NOT_ALPHANUMERIC,
            lower_ascii=True,
        )
        codes, self.vocabulary = words.encoded()
        self.codes = np.insert(codes, words.offsets[1:], NO_WORD)
        self.item_ids = pa.array([item.item_id for item in items], pa.string())
        self.item_starts = counts_to_offsets(words.counts + 1)
        self.longest = words.counts.max(initial=0)
        self.least = np.clip(words.counts, 1, window_words)
        suffix_counts = words.counts - self.least + 1
        self.starts = concat_ranges(self.item_starts[:-1], suffix_counts).astype(
            np.int32
        )
        self.items = counts_to_segment_ids(suffix_counts).astype(np.int32)

    def recoded(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the sequence re-encoded with another vocabulary."""
        code_mapping = (
            pc.index_in(self.vocabulary, vocabulary).fill_null(NO_WORD).to_numpy()
        )
        return np.append(code_mapping, np.int32(NO_WORD))[self.codes]


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added `_SEARCH_RESULT_SCHEMA` struct column, and that column's name."""
    result_col = unique_column_name(docs, "_matched")
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search_udf = make_block_udf(
            partial(_search_shard, _BenchmarkSuffixIndex(items, window_words)),
            _SEARCH_RESULT_SCHEMA,
        )
        if block_index:
            # Materialize between passes, or Spark would fuse them and load all blocks into one worker.
            docs = materialize_to_scratch(docs, "matches").withColumn(
                result_col, search_udf("text", col(result_col)["matches"])
            )
        else:
            docs = docs.withColumn(result_col, search_udf("text"))
    return docs, result_col


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list]:
    """Yield the distinct benchmark items in blocks. An empty benchmark yields one empty block."""
    items = (
        benchmark.selectExpr("string(item_id)", "text", "octet_length(text) AS size")
        .filter("size > 0")
        .distinct()
    )
    block, current_bytes = [], 0
    for item in items.toLocalIterator():
        if current_bytes >= block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append(item)
        current_bytes += item.size
    yield block


def _search_shard(
    test: _BenchmarkSuffixIndex, texts: pa.Array, earlier: pa.Array | None = None
) -> pa.Array:
    words = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower_ascii=True)
    codes, vocabulary = words.encoded()
    tokens = np.insert(
        codes, words.offsets[1:], len(vocabulary) + np.arange(len(texts))
    )
    suffix_array = SuffixArray(tokens, test.longest)
    suffixes, positions, lengths = suffix_array.maximal_matches(
        test.recoded(vocabulary), test.starts, test.least[test.items]
    )

    text_starts = counts_to_offsets(words.counts + 1)
    item_indices = test.items[suffixes]
    text_indices = np.searchsorted(text_starts, positions, side="right") - 1
    item_positions = test.starts[suffixes] - test.item_starts[item_indices]
    columns = [
        positions - text_starts[text_indices],
        lengths,
        test.item_ids.take(item_indices),
        item_positions,
    ]
    matches = pa.record_batch(columns, pa.schema(_MATCH_FIELDS)).to_struct_array()
    if earlier is not None:
        matches = pa.concat_arrays([matches, earlier.flatten().cast(matches.type)])
        text_indices = np.concatenate(
            [text_indices, counts_to_segment_ids(earlier.value_lengths().to_numpy())]
        )

    match_offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    result = {
        "n_words": words.counts,
        "n_hit": _count_matched_words(matches, text_indices, words.offsets),
        "matches": pa.ListArray.from_arrays(
            match_offsets, matches.take(np.argsort(text_indices))
        ),
    }
    return pa.record_batch(result).to_struct_array()


def _count_matched_words(
    matches: pa.StructArray, text_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the words in each text that are covered by at least one match."""
    starts = offsets[text_indices] + matches.field("start").to_numpy()
    ends = starts + matches.field("length").to_numpy()
    coverage = np.cumsum(
        np.bincount(starts, minlength=offsets[-1] + 1)
        - np.bincount(ends, minlength=offsets[-1] + 1)
    )
    return np.diff(counts_to_offsets(coverage > 0)[offsets])
