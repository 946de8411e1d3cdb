"""Segment words into subword pieces using a lattice built with DataFrame operations.

Each word is exploded into substrings up to the maximum piece length and joined to the vocabulary.
The matches are the lattice edges. They are grouped by word, and a higher-order `aggregate` reduces
them to a boundary bitmask (`cuts`), where bit i is set if a piece ends after i characters.

Two algorithms are supported. Unigram models use Viterbi to find the path with the highest total score.
BPE scores only define merge priority, so the highest-scoring path usually differs from the tokenization that
downstream language models were trained on. The BPE algorithm instead replays the merges on the same edges.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from formline.functions.expressions import array_of, with_expressions, aliased_columns
from formline.llm.piece_model import PieceModel

# Maximum word length whose boundary bitmask fits in a bigint.
MAX_WORD_CHARS = 61

# Each edge is packed into a bigint, which is several times cheaper to collect and sort than a struct.
# Fields from high to low bits: score rank, end, length, start, and piece id plus 1 (0 if out of vocabulary).
_RANK_SHIFT = 40
_END_SHIFT = 34
_LENGTH_SHIFT = 28
_START_SHIFT = 22
_EDGE_RANK = f"int(shiftright(edge, {_RANK_SHIFT}))"
_EDGE_START = f"int(shiftright(edge, {_START_SHIFT}) & 63)"
_EDGE_LENGTH = f"int(shiftright(edge, {_LENGTH_SHIFT}) & 63)"
_EDGE_PIECE_ID = f"int(edge & {(1 << _START_SHIFT) - 1}) - 1"
_IS_MERGE = f"edge & {62 << _LENGTH_SHIFT}L > 0L"

# Boundary bitmasks for an edge: its two endpoints, and its full span including the endpoints.
_ENDPOINT_MASK = f"((1L << {_EDGE_LENGTH} | 1) << {_EDGE_START})"
_SPAN_MASK = f"((2L << {_EDGE_LENGTH}) - 1 << {_EDGE_START})"
_IS_ON_PATH = f"shiftright(cuts, {_EDGE_START}) & (2L << {_EDGE_LENGTH}) - 1 = 1L << {_EDGE_LENGTH} | 1"

# The accumulator holds the best path to each position so far. Ties go to the path with the longest final piece.
_VITERBI_EXPR = f"""aggregate(
    sequence(1, length(word)),
    array(named_struct('cost', 0D, 'start', 0, 'cuts', 0L)),
    (best, position) -> array_append(best, array_min(transform(
        filter(edges, edge -> {_EDGE_START} + {_EDGE_LENGTH} = position),
        edge -> named_struct(
            'cost', best[{_EDGE_START}].cost + {{costs}}[{_EDGE_RANK}],
            'start', {_EDGE_START},
            'cuts', best[{_EDGE_START}].cuts | {_ENDPOINT_MASK})))),
    best -> element_at(best, -1).cuts)"""

# Start with every boundary set. In rank order, each edge spanning exactly two pieces clears the boundary between them.
_BPE_MERGE_EXPR = f"""aggregate(
    transform(filter(edges, edge -> {_IS_MERGE}), edge -> {_SPAN_MASK}),
    (2L << length(word)) - 1,
    (cuts, span) -> if(
        bit_count(cuts & span) = 3 AND bit_count(cuts & span << 1 & shiftright(span, 1)) = 1,
        cuts & ~(span << 1 & shiftright(span, 1)),
        cuts))"""

SEGMENTATION_EXPRS = {"unigram": _VITERBI_EXPR, "bpe": _BPE_MERGE_EXPR}


def segment_words(words: DataFrame, model: PieceModel, algorithm: str) -> DataFrame:
    """Segment each `word` and add its piece ids as an `ids` column.

    Args:
        words: Distinct, normalised words of 1 to `MAX_WORD_CHARS` characters. No shuffle is needed if they
            are already partitioned by word. Other columns pass through.
        model: The SentencePiece model. Its vocabulary is broadcast, since the model file bounds its size.
        algorithm: A key of `SEGMENTATION_EXPRS`. BPE requires `model.has_ordered_merges`.
    """
    piece_texts, ids, scores = zip(*model.pieces, strict=True)
    # The last element of these arrays represents an out-of-vocabulary character.
    lengths = np.array([*map(len, piece_texts), 1])
    costs, ranks = np.unique(
        -np.append(scores, model.unknown_score), return_inverse=True
    )
    packed_pieces = (
        ranks << _RANK_SHIFT
        | lengths << _END_SHIFT
        | lengths << _LENGTH_SHIFT
        | np.append(ids, -1) + 1
    )
    vocab = words.sparkSession.createDataFrame(
        pa.table({"piece": piece_texts, "code": packed_pieces[:-1]})
    )

    starts = with_expressions(words, start="explode(sequence(0, length(word) - 1))")
    substrings = with_expressions(
        starts,
        chars=f"explode(sequence(1, least({lengths.max()}, length(word) - start)))",
    )
    joined = with_expressions(
        substrings, piece="substring(word, start + 1, chars)"
    ).join(broadcast(vocab), "piece", "left")
    edge_expr = f"coalesce(code, {packed_pieces[-1]}L) + start * {1 << _END_SHIFT | 1 << _START_SHIFT}L"
    edges_by_word = joined.filter("code IS NOT NULL OR chars = 1").groupBy(
        *words.columns
    )
    lattices = edges_by_word.agg(
        *aliased_columns(edges=f"sort_array(collect_list({edge_expr}))")
    )

    boundaries_expr = SEGMENTATION_EXPRS[algorithm].format(
        costs=f"from_json('{json.dumps(costs.tolist())}', 'array<double>')"
    )
    path_expr = f"transform(array({boundaries_expr}), cuts -> filter(edges, edge -> {_IS_ON_PATH}))[0]"
    sorted_path_expr = (
        f"sort_array(transform({path_expr}, edge -> edge & {(1 << _RANK_SHIFT) - 1}))"
    )
    ids_expr = f"flatten(transform({sorted_path_expr}, edge -> if({_EDGE_PIECE_ID} < 0, {_fallback_ids_expr(model)}, array({_EDGE_PIECE_ID}))))"
    return lattices.select(*words.columns, *aliased_columns(ids=ids_expr))


def _fallback_ids_expr(model: PieceModel) -> str:
    """Build SQL for the ids of an out-of-vocabulary `edge`: byte fallback ids if supported, else the unknown id."""
    if not model.byte_ids:
        return f"array({model.processor.unk_id()})"
    hex_bytes_expr = (
        f"regexp_extract_all(hex(substring(word, {_EDGE_START} + 1, 1)), '..', 0)"
    )
    return f"transform({hex_bytes_expr}, byte -> {array_of(map(str, model.byte_ids))}[int(conv(byte, 16, 10))])"
