"""Check that lattice token IDs match the SentencePiece library for BPE merges and Viterbi segmentation."""

import os
import random

import pytest

from formline.llm import queries
from formline.llm.piece_lattice import segment_words
from formline.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from formline.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.support import make_documents, collect_in_order
from tests.support import get_physical_plan, read_rows

EDGE_CASE_TEXTS = [
    "",
    "Internationalization isn't straightforward: 1,234.50 €",
    "tabs\tand\r\nbreaks\n\nnul\0 <s> <0x41> <unk>",
    "ﬁ Ⅳ 漢字かな 😀👩‍👩‍👧 é",
    "a" * 60,
    "a" * 61,
    "-" * 500 + " rule",
]
WHITESPACE_TEXTS = [" ", "  two  spaces ", " " * 31 + "indent", " " * 200]

# Appending this trainer spec field to a model file turns it into a unigram model with the same scores.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model(spark) -> PieceModel:
    return PieceModel.load(spark, f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL_FILE}")


def generate_texts_from_vocab(model: PieceModel) -> list[str]:
    rng = random.Random(8)
    pieces = [piece for piece, _, _ in model.pieces]
    return ["".join(rng.choices(pieces, k=30)) for _ in range(150)]


def test_bpe_ids_match_sentencepiece_for_broadcast_and_joined_words(spark, model):
    texts = EDGE_CASE_TEXTS + WHITESPACE_TEXTS + generate_texts_from_vocab(model)
    encoded_df = encode_pieces(make_documents(spark, texts), model, broadcast_words=100)
    actual = collect_in_order(
        decode_pieces(encoded_df, model, into="decoded"), "token_ids", "decoded"
    )
    assert actual == list(zip(model.processor.encode(texts), texts))


def test_unigram_viterbi_finds_best_path_and_matches_sentencepiece(spark, model):
    unigram = PieceModel(model.content + UNIGRAM_TYPE_OVERRIDE)
    scores = {piece: score for piece, _, score in model.pieces}
    assert (model.kind, unigram.kind) == ("bpe", "unigram")

    def compute_best_score(word: str) -> float:
        split_scores = [
            scores[word[:end]] + compute_best_score(word[end:])
            for end in range(1, len(word) + 1)
            if word[:end] in scores
        ]
        return max(split_scores, default=0.0)

    rng = random.Random(9)
    words = [
        "".join(rng.choices("etaoinshrdl", k=rng.randint(1, 10))) for _ in range(200)
    ]
    paths = collect_in_order(
        encode_pieces(make_documents(spark, words), unigram), "token_ids"
    )
    path_scores = [sum(map(model.processor.get_score, path)) for path in paths]
    assert path_scores == [compute_best_score(f" {word}") for word in words]
    # SentencePiece sums in single precision, where this model's -1e9 score for a space masks small differences.
    assert (
        sum(
            actual == expected
            for actual, expected in zip(paths, unigram.processor.encode(words))
        )
        >= 195
    )


def test_sample_documents_match_sentencepiece_ids_and_round_trip(
    spark, small_dir, model
):
    actual = {
        row.doc_id: (row.token_ids, row.round_trips)
        for row in queries.piece_ids(spark, small_dir).collect()
    }
    docs = read_rows(small_dir, "documents")
    assert actual == {
        doc["doc_id"]: (model.processor.encode(doc["text"]), True) for doc in docs
    }


def test_decode_skips_null_and_control_ids_and_replaces_invalid_bytes(spark, model):
    (word_id,), invalid_byte_id = model.processor.encode("word"), model.byte_ids[0xFF]
    rows = list(enumerate([None, [], [1, word_id, None, 2], [invalid_byte_id]]))
    token_ids_df = spark.createDataFrame(rows, "row int, token_ids array<int>")
    assert collect_in_order(decode_pieces(token_ids_df, model), "text") == [
        "",
        "",
        "word",
        "�",
    ]


def test_prepartitioned_words_are_not_reshuffled(spark, model):
    words_df = spark.range(10).selectExpr("string(id) AS word").repartition(2, "word")
    assert (
        get_physical_plan(segment_words(words_df, model, "unigram")).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_rejects_bpe_model_when_piece_outranks_its_parts(spark, model):
    # Append a synthetic piece with the highest score, 0.
    invalid_model = PieceModel(model.content + b"\x0a\x08\x0a\x06ionion")
    with pytest.raises(ValueError, match="outrank"):
        encode_pieces(make_documents(spark, ["a"]), invalid_model)
