"""Test removal of lines whose template recurs across documents. The boilerplate is synthetic."""

import random

from formline.llm.line_templates import TemplateTreeConfig, remove_template_lines
from tests.llm import brute_force
from tests.llm.support import make_documents, collect_in_order, generate_words

NAMES = "Ann Bo Cy Di Ed Flo".split()


def test_treats_numbers_and_rare_words_as_variables_and_preserves_prose(spark):
    texts = [
        f"Page {i} of 9\nWhat {name} wrote.\n\nThis entry was posted by  {name} under news"
        for i, name in enumerate(NAMES)
    ]
    texts += ["This entry has nothing else in common here", "echo\n" * 9]
    cleaned = collect_in_order(
        remove_template_lines(make_documents(spark, texts)),
        "text",
        "n_lines",
        "removed_lines",
    )
    assert cleaned[:6] == [(f"What {name} wrote.\n", 4, [0, 3]) for name in NAMES]
    assert cleaned[6:] == [(texts[6], 1, []), (texts[7], 10, [])]


def test_counts_duplicate_rows_once_and_distinct_ids_separately(spark):
    docs = make_documents(
        spark, ["row"] * 5 + ["copy"] * 5, ids=[1] * 5 + [2, 3, 4, 5, None]
    )
    assert (
        collect_in_order(remove_template_lines(docs), "text") == ["row"] * 5 + [""] * 5
    )


def test_matches_brute_force_with_skewed_tree_leaves(spark, eager_splitting):
    rng = random.Random(6)
    config = TemplateTreeConfig(leading_tokens=1, min_documents=3, min_constants=3)
    templates = [
        ["Note", *generate_words(rng, rng.choice([2, 6, 6]))] for _ in range(25)
    ]

    def make_line() -> str:
        tokens = rng.choice(templates)
        mutated_tokens = [
            rng.choice([token] * 6 + [*generate_words(rng, 2), str(rng.random())])
            for token in tokens
        ]
        return rng.choice([" ", "\t", "  "]).join(mutated_tokens) + rng.choice(
            ["", "\r"]
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(0, 8))) for _ in range(120)
    ]
    expected = brute_force.strip_template_lines(texts, config)
    assert (
        collect_in_order(
            remove_template_lines(make_documents(spark, texts), config), "text"
        )
        == expected
    )
    assert 0.3 < len("".join(expected)) / len("".join(texts)) < 0.97
