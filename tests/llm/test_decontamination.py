"""Test suffix-array decontamination against a brute-force comparison of every position and benchmark item."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from formline.llm.decontamination import drop_contaminated, mark_contamination
from formline.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.support import make_documents, collect_in_order, generate_words
from tests.support import get_physical_plan


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(token_ids):
    tokens = [*token_ids, 3]
    order = SuffixArray(np.array(tokens), depth=len(tokens)).order
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


def test_matches_brute_force_across_benchmark_blocks(spark):
    rng = random.Random(3)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é1"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    items = {
        str(i): make_text(n_words)
        for i, n_words in enumerate([0, 1, 3, 4, 5, 9, 12, 20, 20, 6, 7, 8])
    }
    texts = [make_text(rng.randint(0, 40)) for _ in range(40)] + ["a " * 30, items["7"]]
    benchmark = make_benchmark(
        spark, [(int(item_id), item) for item_id, item in items.items()] * 2
    )
    marked = mark_contamination(
        make_documents(spark, texts), benchmark, window_words=4, block_bytes=100
    )
    for text, (matches, n_hit, item_ids) in zip(
        texts, collect_in_order(marked, "matches", "n_hit", "item_ids"), strict=True
    ):
        expected = brute_force.maximal_matches(text, items, 4)
        assert [tuple(match.values()) for match in matches] == expected
        assert n_hit == len(
            {
                position
                for start, length, _, _ in expected
                for position in range(start, start + length)
            }
        )
        assert item_ids == sorted({item_id for _, _, item_id, _ in expected})


def test_drops_documents_at_five_percent_overlap_without_shuffle(spark):
    item = [f"q{i}" for i in range(20)]
    filler = generate_words(random.Random(4), 248)
    texts = [
        " ".join(words)
        for words in (item[:13] + filler[:247], item[:13] + filler, item[:12], item[7:])
    ]
    decontaminated = drop_contaminated(
        make_documents(spark, texts), make_benchmark(spark, [(1, " ".join(item))])
    )
    assert collect_in_order(decontaminated, "doc_id") == [1, 2]
    assert (
        "Exchange" not in get_physical_plan(decontaminated)
        and get_physical_plan(decontaminated).count("ArrowEvalPython") == 1
    )


def test_empty_benchmark_flags_no_documents(spark):
    marked = mark_contamination(
        make_documents(spark, ["a b", None]), make_benchmark(spark, [])
    )
    assert collect_in_order(marked, "n_words", "longest_match", "contaminated") == [
        (2, 0, False),
        (0, 0, False),
    ]
