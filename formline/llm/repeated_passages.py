"""Remove repeated passages by iteratively doubling the n-gram size.

Every window in the corpus starts as a candidate. A window can only be repeated if the shorter n-grams inside
it are, so candidates are filtered on short n-grams, then on n-grams twice as long, and so on until the n-gram
covers the whole window or no candidates remain. Each pass reads only the output of the previous one.

One n-gram is enough to test a window as long as all its copies select the same one, so the n-gram with the
minimum hash is used as the anchor. Adjacent windows usually share an anchor, so the first pass shuffles about
one entry per 14 words. The last pass has one entry per remaining window, so entries are packed into one row
per block and bin, and passages are deduplicated by text after the first pass.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length, xxhash64

from formline.functions.expressions import with_expressions, aliased_columns
from formline.llm.blocks import as_bytes, make_block_udf, map_blocks
from formline.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    attach,
    select_keyed_texts,
)
from formline.llm.steps import materialize_to_scratch, workspace
from formline.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    compute_ngram_hashes,
    sliding_argmin,
)
from formline.operators.joins import equi_join
from formline.operators.skew import get_shuffle_partitions

WINDOW_WORDS = 35

# Shorter n-grams repeat by chance too often to be a useful filter.
_MIN_NGRAM_WORDS = 8

# Approximate maximum number of entries per bin. A single task sorts each bin in memory.
_ENTRIES_PER_BIN = 1 << 20

_PASSAGE_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, start int, end int, text string, copied boolean"
)
_BIN_SCHEMA = "bin int, entries binary"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs elsewhere, in the same or another document.

    All occurrences are removed, including the first. Words are split on ASCII whitespace and compared without
    normalisation, using a 96-bit hash per window. Repeats are detected on the original input. A null text is
    returned as an empty string, and a text shorter than a window is unchanged. A duplicate row counts as
    another occurrence; null and duplicate ids do not affect the result.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        window_words: Minimum passage length in words.

    Returns:
        The input rows with the remaining `text` (whitespace preserved), the original `n_words`,
        `n_removed`, and `removed_spans` as zero-based word positions with exclusive ends.
    """
    with workspace(docs.sparkSession, "repeated-spans") as save_result:
        passages = find_repeated_passages(docs, window_words)
        spans = save_result(
            passages.groupBy(*DOCUMENT_KEY).agg(
                *aliased_columns(spans="array_sort(collect_set(struct(start, end)))")
            )
        )
    remove_spans_udf = make_block_udf(_remove_spans, _RESULT_SCHEMA)
    return attach(
        docs, spans, lambda matched: remove_spans_udf("text", matched["spans"])
    )


def find_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per maximal run of repeated windows, with `DOCUMENT_KEY`, `start`, `end` and `text`."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    smallest_size, *larger_sizes = _get_ngram_sizes(window_words)
    texts = with_expressions(
        select_keyed_texts(docs), start="0", copied="false", id_hash="xxhash64(doc_id)"
    )
    passages, duplicates = _split_duplicate_passages(
        _survivors(texts, ["id_hash", "text_hash"], window_words, smallest_size)
    )
    for run_words in larger_sizes:
        if passages.isEmpty():
            break
        passages = _survivors(passages, ["passage_id"], window_words, run_words)
    return passages.unionByName(duplicates, allowMissingColumns=True).drop(
        "passage_id", "copied"
    )


def _split_duplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate passages by text, returning the representatives and their duplicates separately.

    A representative with duplicates is flagged as `copied`. All of its windows are known to be repeated, and
    it is retained only so that other passages can match against it.
    """
    by_text = passages.groupBy(xxhash64("text"), F.hash("text"))
    representatives = by_text.agg(
        *aliased_columns(passage_id="min(passage_id)", copied="count(*) > 1")
    )
    representatives = materialize_to_scratch(
        representatives.select("passage_id", "copied"), "leading-passages"
    ).hint("merge")
    distinct = materialize_to_scratch(
        equi_join(passages.drop("copied"), representatives, ["passage_id"], "inner"),
        "distinct-passages",
    )
    return distinct, equi_join(passages, representatives, ["passage_id"], "anti")


def _get_ngram_sizes(window_words: int) -> list[int]:
    """Return n-gram sizes that double up to the window size, e.g. 9, 18 and 35."""
    half = (window_words + 1) // 2
    return (
        [*_get_ngram_sizes(half), window_words]
        if half >= _MIN_NGRAM_WORDS
        else [window_words]
    )


def _survivors(
    passages: DataFrame, owner: Sequence[str], window_words: int, run_words: int
) -> DataFrame:
    """Trim passages to the windows whose anchor of `run_words` words also occurs as an anchor elsewhere.

    `owner` lists the non-null bigint key columns that identify a passage. The result includes a `passage_id`.
    """
    location_fields = [
        *((name, np.int64) for name in owner),
        ("first_window", np.int32),
    ]
    window_count_dtype = np.min_scalar_type(window_words)
    entry = np.dtype(
        [
            ("hash", np.uint64),
            ("second_hash", np.uint32),
            *location_fields,
            ("windows", window_count_dtype),
        ]
    )
    # A word takes at least two bytes, and an anchor is selected by about half of the windows that contain it.
    max_entries = (passages.agg(F.sum(octet_length("text"))).first()[0] or 0) // (
        window_words - run_words + 2
    )
    bins = max(max_entries // _ENTRIES_PER_BIN, 2 * get_shuffle_partitions(passages))

    def find_unique_windows(rows: pa.Table) -> pa.Table:
        entries = _deduplicate_anchors(
            np.frombuffer(b"".join(as_bytes(rows["entries"])), entry)
        )
        is_unique = entries["windows"] > 0
        window_ranges = {
            name: entries[name][is_unique].astype(np.int32)
            for name in ("first_window", "windows")
        }
        return pa.table(
            {name: entries[name][is_unique] for name in owner} | window_ranges
        )

    with workspace(passages.sparkSession, "passages") as save_result:
        anchors = map_blocks(
            passages,
            partial(_bin_anchors, entry, bins, window_words, run_words),
            _BIN_SCHEMA,
        )
        schema = ", ".join(
            [*(f"{name} bigint" for name in owner), "first_window int, windows int"]
        )
        unique_windows = (
            anchors.groupBy("bin")
            .applyInArrow(find_unique_windows, schema)
            .groupBy(*owner)
        )
        unique_windows = materialize_to_scratch(
            unique_windows.agg(
                *aliased_columns(cleared="collect_list(struct(first_window, windows))")
            ),
            "unique-windows",
        )
        # Force a sort-merge join: the lists compress so well that file size is not a safe broadcast estimate.
        joined = equi_join(passages, unique_windows.hint("merge"), owner, "left")
        remaining = map_blocks(
            joined, partial(_remove_cleared_windows, window_words), _PASSAGE_SCHEMA
        )
        return save_result(
            remaining.withColumn("passage_id", monotonically_increasing_id())
        )


def _bin_anchors(
    entry: np.dtype,
    bins: int,
    window_words: int,
    run_words: int,
    passages: pa.RecordBatch,
) -> dict:
    """Bin each anchor with the range of windows that selected it. A hot anchor is emitted once per block."""
    words = TokenizedTexts(passages["text"])
    word_hashes = words.hashes()
    window_counts = np.maximum(words.counts - window_words + 1, 0)
    ngram_hashes = compute_ngram_hashes(word_hashes, run_words)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    window_anchors = sliding_argmin(ngram_hashes, window_words - run_words + 1)[
        window_starts
    ]
    range_starts = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    anchors = window_anchors[range_starts]
    passage_indices = counts_to_segment_ids(window_counts)[range_starts]
    fields = {
        # Selecting the minimum hash skews the high bytes low, so use the low bytes to spread anchors evenly over bins.
        "hash": ngram_hashes[anchors].byteswap(),
        "second_hash": compute_ngram_hashes(word_hashes.byteswap(), run_words)[anchors],
        "first_window": window_starts[range_starts] - words.offsets[passage_indices],
        "windows": np.where(
            np.asarray(passages["copied"])[passage_indices],
            0,
            np.diff(range_starts, append=len(window_starts)),
        ),
    }
    entries = np.empty(len(anchors), entry)
    for name in entry.names:
        entries[name] = (
            fields[name]
            if name in fields
            else passages[name].to_numpy()[passage_indices]
        )
    entries = _deduplicate_anchors(entries)
    bin_ids = (entries["hash"] >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    used_bins, bin_sizes = np.unique(bin_ids, return_counts=True)
    return {
        "bin": used_bins,
        "entries": [
            entries[start:end].tobytes()
            for start, end in pairwise(counts_to_offsets(bin_sizes))
        ],
    }


def _deduplicate_anchors(entries: np.ndarray) -> np.ndarray:
    """Return one entry per anchor, sorted by hash. Repeated anchors get `windows` = 0, so they clear no windows."""
    entries = entries.take(np.argsort(entries["hash"]))
    same_hash = np.diff(entries["hash"]) == 0
    if np.diff(entries["second_hash"])[same_hash].any():
        entries = entries.take(np.lexsort((entries["second_hash"], entries["hash"])))
    is_duplicate = np.zeros(len(entries) + 1, bool)
    is_duplicate[1:-1] = same_hash & (np.diff(entries["second_hash"]) == 0)
    entries["windows"][is_duplicate[1:]] = 0
    return entries.compress(~is_duplicate[:-1])


def _remove_cleared_windows(window_words: int, passages: pa.RecordBatch) -> dict:
    """Drop the unique windows listed in `cleared` and return the remaining passages."""
    words = TokenizedTexts(passages["text"])
    cleared = passages["cleared"]
    cleared_ranges = cleared.flatten()
    cleared_rows = counts_to_segment_ids(
        cleared.value_lengths().fill_null(0).to_numpy()
    )
    is_candidate = np.zeros(len(words.starts) + len(passages), bool)
    # Pad each passage with a sentinel slot that terminates its last run of candidates.
    slot_offsets = counts_to_offsets(words.counts + 1)
    is_candidate[
        concat_ranges(slot_offsets[:-1], np.maximum(words.counts - window_words + 1, 0))
    ] = True
    cleared_starts = (
        slot_offsets[cleared_rows] + cleared_ranges.field("first_window").to_numpy()
    )
    is_candidate[
        concat_ranges(cleared_starts, cleared_ranges.field("windows").to_numpy())
    ] = False

    boundaries = np.flatnonzero(np.diff(is_candidate, prepend=False))
    passage_indices = np.searchsorted(slot_offsets, boundaries[0::2], side="right") - 1
    first_word = boundaries[0::2] - passage_indices
    last_word = boundaries[1::2] - passage_indices + window_words - 2
    shift = (
        passages["start"].to_numpy()[passage_indices] - words.offsets[passage_indices]
    )
    return {
        name: passages[name].take(passage_indices) for name in (*DOCUMENT_KEY, "copied")
    } | {
        "start": first_word + shift,
        "end": last_word + 1 + shift,
        "text": _to_string_array(
            [
                words.data[start:end]
                for start, end in zip(words.starts[first_word], words.ends[last_word])
            ]
        ),
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    merged = [_merge_spans(row_spans or []) for row_spans in spans.to_pylist()]
    cleaned_texts = []
    for row, row_spans in enumerate(merged):
        text_start = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        word_starts = np.append(
            words.starts[words.offsets[row] : words.offsets[row + 1]], text_end
        )
        boundaries = [
            text_start,
            *(word_starts[position] for span in row_spans for position in span),
            text_end,
        ]
        cleaned_texts.append(
            b"".join(
                words.data[start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
        )
    columns = {
        "text": _to_string_array(cleaned_texts),
        "n_words": words.counts,
        "n_removed": pa.array(
            [sum(end - start for start, end in row_spans) for row_spans in merged],
            pa.int64(),
        ),
        "removed_spans": pa.array(merged, spans.type),
    }
    return pa.record_batch(columns).to_struct_array()


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge sorted spans that overlap or are adjacent."""
    merged = []
    for span in spans:
        start = (
            merged.pop()[0]
            if merged and merged[-1][1] >= span["start"]
            else span["start"]
        )
        merged.append((start, span["end"]))
    return merged


def _to_string_array(values: list[bytes]) -> pa.Array:
    """Convert byte slices to a string array without validation, since the source text may not be valid UTF-8."""
    return pa.array(values, pa.binary()).view(pa.string())
