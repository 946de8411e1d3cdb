"""Test that level-wise n-gram doubling removes the same words as a brute-force count of every window."""

import random

import pytest

from formline.llm import blocks, repeated_passages
from formline.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import make_documents, collect_in_order, generate_words


@pytest.mark.parametrize("window", [3, 35])
def test_retained_words_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1500)
    rng = random.Random(window)
    source_words = generate_words(rng, 400)
    texts = [
        " ".join(source_words),
        "ha " * (window + 1),
        "ho " * window,
        "tic tac " * window,
        None,
    ]
    for _ in range(60):
        start = rng.randrange(350)
        length = rng.choice([9, 18, window - 1, window, window + 1, 50])
        words = [
            *generate_words(rng, rng.randint(0, 40)),
            *source_words[start : start + length],
            *generate_words(rng, 2),
        ]
        texts.append("".join(word + rng.choice([" ", "\n", " \t"]) for word in words))

    cleaned = collect_in_order(
        remove_repeated_passages(make_documents(spark, texts), window),
        "text",
        "n_words",
        "n_removed",
    )
    expected = [
        (words, len(words))
        for words in brute_force.deduplicate_word_spans(texts, window)
    ]
    assert [
        (text.split(), n_words - n_removed) for text, n_words, n_removed in cleaned
    ] == expected


def test_preserves_whitespace_and_case_and_treats_duplicate_rows_as_repeats(spark):
    texts = ["one\n a b c d  two\nthree", "a b c x b c d", "A b c", "p q r", "p q r"]
    cleaned = remove_repeated_passages(
        make_documents(spark, texts, ids=[1, 1, None, 2, 2]), window_words=3
    )
    assert collect_in_order(cleaned, "text") == [
        "one\n two\nthree",
        "x ",
        "A b c",
        "",
        "",
    ]
    spans = collect_in_order(cleaned, "removed_spans")
    assert spans[:3] == [
        [{"start": 1, "end": 5}],
        [{"start": 0, "end": 3}, {"start": 4, "end": 7}],
        [],
    ]


def test_long_duplicate_passages_do_not_shuffle_one_row_per_window(spark, monkeypatch):
    row_counts = []

    def map_blocks_spy(*args):
        df = blocks.map_blocks(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(repeated_passages, "map_blocks", map_blocks_spy)
    passage = " ".join(f"w{i}" for i in range(5000))
    cleaned = remove_repeated_passages(
        make_documents(spark, [f"first {passage}", f"{passage} last"])
    )
    assert collect_in_order(cleaned, "text", "n_removed") == [
        ("first ", 5000),
        ("last", 5000),
    ]
    assert max(row_counts) < 100


def test_deduplicates_passages_before_longer_ngrams_and_still_detects_excerpts(
    spark, monkeypatch
):
    passage_counts = []
    original_survivors = repeated_passages._survivors

    def survivors_spy(passages, *args):
        passage_counts.append(passages.count())
        return original_survivors(passages, *args)

    monkeypatch.setattr(repeated_passages, "_survivors", survivors_spy)
    words = [f"w{i}" for i in range(100)]
    cleaned = remove_repeated_passages(
        make_documents(
            spark, [" ".join(words)] * 20 + [" ".join(["own", *words[30:70]])]
        )
    )
    assert collect_in_order(cleaned, "n_removed") == [100] * 20 + [40]
    assert passage_counts == [21, 2, 2]
