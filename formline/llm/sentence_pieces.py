"""Encode documents as SentencePiece token ids and decode them back to text.

Each distinct word in the corpus is segmented once using its lattice. To map the ids back to word positions
without shuffling a row per occurrence, the most frequent words are broadcast, up to a fixed limit. Only the
remaining words, a few percent, are joined back to the documents that contain them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, length, log2, size

from formline.functions.expressions import aliased_columns
from formline.llm.blocks import make_block_udf, map_blocks
from formline.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    attach,
    select_keyed_texts,
)
from formline.llm.piece_lattice import MAX_WORD_CHARS, segment_words
from formline.llm.piece_model import PieceModel
from formline.llm.steps import materialize_to_scratch, workspace
from formline.operators.joins import lookup_join
from formline.operators.sizing import compute_task_count

MAX_BROADCAST_WORDS = 500_000

# Each block scans all broadcast words once, so blocks are larger here than elsewhere.
_BLOCK_BYTES = 6 << 20
_OCCURRENCE_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, position int, word string"

_MAX_WORDS_PER_TASK = 30_000
_MIN_WORDS_PER_TASK = 5_000

# A task's lattices fit in a hash table, so avoid Spark's default fallback to sort-based aggregation at 128 groups.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
        2 * _MAX_WORDS_PER_TASK
    )
}


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    algorithm: str | None = None,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    verify: bool = False,
) -> DataFrame:
    """Encode each text in full, producing the same ids as SentencePiece, without BOS or EOS tokens.

    Null and empty texts produce no ids. Identical texts get identical ids regardless of `doc_id`. An
    out-of-vocabulary character is encoded as bytes, or as one unknown piece if the model has no byte fallback.
    A word that is too long for a lattice, such as a line of a hundred dashes, is segmented by the library instead.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        model: A model without user-defined symbols.
        algorithm: `unigram` for the Viterbi path or `bpe` for merges. Defaults to the model's kind.
        broadcast_words: Maximum number of words to broadcast, each at most `MAX_WORD_CHARS` characters long.
            Does not affect the result.
        verify: Whether to also decode the ids and report in `round_trips` whether they reproduce the text.

    Returns:
        The input rows with `token_ids` and `n_tokens` added.
    """
    context = docs.sparkSession.sparkContext
    texts = select_keyed_texts(docs)
    algorithm = algorithm or model.kind
    if algorithm == "bpe" and not model.has_ordered_merges:
        raise ValueError(
            "The model has pieces that outrank their own parts, which no trained BPE model does"
        )
    with workspace(docs.sparkSession, "rare-words") as save_result:
        lexicon = _build_lexicon(texts, model, algorithm)
        is_common = _frequent_word_condition(lexicon, broadcast_words)
        common = context.broadcast(
            lexicon.filter(is_common).select("word", "ids").toArrow().combine_chunks()
        )
        rare_occurrences = map_blocks(
            texts,
            partial(_find_rare_word_occurrences, model, common),
            _OCCURRENCE_SCHEMA,
            _BLOCK_BYTES,
        )
        joined = lookup_join(
            materialize_to_scratch(rare_occurrences, "wanted-words"),
            lexicon.filter(~is_common),
            ["word"],
            "inner",
            spread_by=DOCUMENT_KEY,
        )
        ordered_ids_expr = "flatten(sort_array(collect_set(struct(position, array_append(ids, -1) AS ids))).ids)"
        rare = save_result(
            joined.groupBy(*DOCUMENT_KEY).agg(*aliased_columns(ids=ordered_ids_expr))
        )

    result_schema = "token_ids array<int>" + ", round_trips boolean" * verify
    assemble_udf = make_block_udf(
        partial(_assemble_token_ids, model, common, verify), result_schema, _BLOCK_BYTES
    )
    encoded = attach(docs, rare, lambda matched: assemble_udf("text", matched["ids"]))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


def decode_pieces(
    encoded: DataFrame, model: PieceModel, into: str = "text"
) -> DataFrame:
    """Decode each row's `token_ids` and store the text in the column named by `into`.

    This inverts `encode_pieces` except for the model's normalisation, and U+2581 decodes to a space. Null
    lists, null ids and control ids produce no text, and invalid UTF-8 bytes decode to U+FFFD. An id outside
    the model's vocabulary raises an error.
    """
    return encoded.withColumn(into, make_block_udf(model.decode, "string")("token_ids"))


def _build_lexicon(texts: DataFrame, model: PieceModel, algorithm: str) -> DataFrame:
    """Return each distinct `word` with its occurrence count (`uses`) and token `ids`."""
    block_counts = map_blocks(
        texts.select("text"),
        partial(_count_words, model),
        "word string, uses bigint",
        _BLOCK_BYTES,
    )
    words = materialize_to_scratch(
        block_counts.groupBy("word").agg(*aliased_columns(uses="sum(uses)")), "words"
    )
    num_tasks = compute_task_count(
        texts.sparkSession, words.count(), _MIN_WORDS_PER_TASK, _MAX_WORDS_PER_TASK
    )
    within_max_length = length("word") <= MAX_WORD_CHARS
    encode_udf = make_block_udf(model.encode_words, "array<int>")
    segmented = segment_words(
        words.filter(within_max_length).repartition(num_tasks, "word"), model, algorithm
    )
    return materialize_to_scratch(
        segmented.union(
            words.filter(~within_max_length).withColumn("ids", encode_udf("word"))
        ),
        "lexicon",
        _HASH_AGGREGATE_CONF,
    )


def _frequent_word_condition(lexicon: DataFrame, max_words: int) -> Column:
    """Build a filter matching at most `max_words` words: those within the length limit and above a frequency cutoff."""
    within_max_length = length("word") <= MAX_WORD_CHARS
    # Bucket frequencies in quarter steps on a log2 scale, which gives at most 256 buckets.
    frequency_bucket = floor(4 * log2("uses"))
    total_words = 0
    for bucket, word_count in sorted(
        lexicon.filter(within_max_length).groupBy(frequency_bucket).count().collect(),
        reverse=True,
    ):
        total_words += word_count
        if total_words > max_words:
            return within_max_length & (frequency_bucket > bucket)
    return within_max_length


def _count_words(model: PieceModel, block: pa.RecordBatch) -> dict:
    words, _ = model.words(block["text"])
    return {
        "word": words.dictionary.cast(pa.string()),
        "uses": np.bincount(words.indices),
    }


def _find_rare_word_occurrences(
    model: PieceModel, common: Broadcast, block: pa.RecordBatch
) -> dict:
    """Return each occurrence of a non-broadcast word with its document key and position in the document."""
    words, offsets = model.words(block["text"])
    distinct_words = words.dictionary.cast(pa.string())
    indices = words.indices.to_numpy()
    rare_positions = np.flatnonzero(
        (_lookup_word_indices(distinct_words, common.value["word"]) < 0)[indices]
    )
    doc_indices = np.searchsorted(offsets, rare_positions, side="right") - 1
    occurrences = {
        "position": rare_positions - offsets[doc_indices],
        "word": distinct_words.take(indices[rare_positions]),
    }
    return {name: block[name].take(doc_indices) for name in DOCUMENT_KEY} | occurrences


def _assemble_token_ids(
    model: PieceModel,
    common: Broadcast,
    verify: bool,
    texts: pa.Array,
    rare: pa.ListArray,
) -> pa.Array:
    """Concatenate the token ids of each text's words. `rare` holds its rare words' ids, with -1 after each word."""
    words, offsets = model.words(texts)
    common_rows = _lookup_word_indices(
        words.dictionary.cast(pa.string()), common.value["word"]
    )
    indices = words.indices.to_numpy().copy()
    flat_rare_ids = rare.flatten().to_numpy()
    word_ends = np.flatnonzero(flat_rare_ids < 0)
    indices[(common_rows < 0)[indices]] = len(common_rows) + np.arange(len(word_ends))
    common_ids = (
        common.value["ids"]
        .take(pa.array(common_rows, mask=common_rows < 0))
        .combine_chunks()
    )
    rare_ids = pa.ListArray.from_arrays(
        np.append(0, word_ends - np.arange(len(word_ends))),
        flat_rare_ids[flat_rare_ids >= 0],
        common_ids.type,
    )

    ids_by_word = pa.concat_arrays([common_ids, rare_ids]).take(indices)
    result = {
        "token_ids": pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )
    }
    if verify:
        result["round_trips"] = pc.equal(
            pa.array(model.decode(result["token_ids"])), texts.fill_null("")
        )
    return pa.record_batch(result).to_struct_array()


def _lookup_word_indices(words: pa.Array, vocabulary: pa.ChunkedArray) -> np.ndarray:
    """Return each distinct word's index in `vocabulary`, or -1. The hash table is built on the smaller `words` side."""
    indices = np.full(len(words) + 1, -1)
    indices[pc.index_in(vocabulary, words).fill_null(-1).to_numpy()] = np.arange(
        len(vocabulary)
    )
    return indices[:-1]
