"""Test that signatures have no false negatives and the join yields the same components as an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.llm import near_duplicates
from formline.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    jaccard_join,
)
from formline.llm.partenum import PartEnum
from tests.llm import brute_force
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    collect_in_order,
    generate_words,
)


def generate_near_duplicates(
    rng: random.Random, word_counts: list[int], members: int
) -> list[str]:
    """For each word count, generate a cluster of `members` texts that differ by a few random edits."""
    texts = []
    for n_words in word_counts:
        cluster = [generate_words(rng, n_words)]
        while len(cluster) < members:
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(0, 1 + n_words // 30)
                )
            )
        texts += map(" ".join, cluster)
    return texts


@settings(max_examples=60, deadline=None)
@given(
    seed=st.integers(),
    shingle_words=st.sampled_from([1, 3, 5]),
    threshold=st.sampled_from(
        [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
    ),
    subsets=st.sampled_from([(1, 0), (3, 1), (4, 2)]),
    slack=st.sampled_from([1.0, 1.2]),
)
def test_similar_sets_share_a_required_signature(
    seed, shingle_words, threshold, subsets, slack
):
    rng = random.Random(seed)
    texts = generate_near_duplicates(
        rng, [rng.randint(1, 12), rng.randint(13, 200)], members=8
    )
    signatures = pa.table(
        PartEnum(shingle_words, threshold, *subsets, slack).signatures(pa.array(texts))
    ).to_pandas()
    ranks = signatures.groupby(["row", "band"]).signature.rank(method="first")
    required = signatures[ranks <= signatures.needed].groupby("row").signature.agg(set)
    assert all(
        required[a] & required[b]
        for a, b in brute_force.find_similar_pairs(texts, shingle_words, threshold)
    )


def test_unrelated_texts_share_few_signatures():
    rng = random.Random(1)
    texts = pa.array([" ".join(generate_words(rng, 300)) for _ in range(50)])
    counts = Counter(
        PartEnum(3, Fraction(9, 10)).signatures(texts)["signature"].tolist()
    )
    assert sum(count for count in counts.values() if count > 1) < 0.01 * counts.total()


@pytest.mark.parametrize(
    ("shingle_words", "threshold", "chunk_bytes"), [(3, "0.9", 2**20), (5, "0.8", 4000)]
)
def test_connected_components_match_brute_force(
    spark, eager_splitting, shingle_words, threshold, chunk_bytes
):
    rng = random.Random(2)
    boilerplate = generate_words(rng, 60)
    texts = generate_near_duplicates(
        rng, [1, 2, 4, 12, 40, 80, 300], members=9
    ) + generate_near_duplicates(rng, [70], members=90)
    texts += [
        " ".join(generate_words(rng, n_words) + boilerplate) for n_words in range(30)
    ]
    rng.shuffle(texts)
    labels = brute_force.find_connected_components(
        len(texts),
        brute_force.find_similar_pairs(texts, shingle_words, Fraction(threshold)),
    )
    shingle_counts = [
        len(brute_force.get_shingles(text, shingle_words)) for text in texts
    ]

    grouped = group_near_duplicates(
        make_documents(spark, texts), shingle_words, float(threshold), chunk_bytes
    )
    expected = [
        (n_shingles, label, labels.count(label))
        for n_shingles, label in zip(shingle_counts, labels)
    ]
    assert (
        collect_in_order(grouped, "n_shingles", "component_id", "component_size")
        == expected
    )
    assert 20 < len(set(labels)) < len(texts) - 50


def test_jaccard_join_returns_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicates(random.Random(3), [3, 30, 90], members=25)
    edges, members = jaccard_join(
        make_documents(spark, texts), shingle_words=2, threshold=0.75, chunk_bytes=5000
    )
    text_by_id = {row.text_id: texts[row.doc_id] for row in members.collect()}
    actual = {
        frozenset((text_by_id[a], text_by_id[b])): similarity
        for a, b, similarity in edges.collect()
    }
    expected = {}
    for a, b in brute_force.find_similar_pairs(texts, 2, Fraction(3, 4)):
        shingles_a, shingles_b = (
            brute_force.get_shingles(texts[index], 2) for index in (a, b)
        )
        expected[frozenset((texts[a], texts[b]))] = len(shingles_a & shingles_b) / len(
            shingles_a | shingles_b
        )
    assert actual == {
        pair: similarity for pair, similarity in expected.items() if len(pair) == 2
    }


def test_tile_count_is_linear_for_near_duplicates_and_shared_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(4)
    tile_counts = []
    original_compare = near_duplicates._compare
    boilerplate = generate_words(rng, 150)
    base_words = generate_words(rng, 300)
    texts = [" ".join(generate_words(rng, 45) + boilerplate) for _ in range(400)]
    texts += [" ".join(apply_random_edits(rng, base_words, 1)) for _ in range(400)]

    def compare_spy(tiles, *args, **kwargs):
        tile_counts.append(tiles.count())
        return original_compare(tiles, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    assert collect_in_order(
        drop_near_duplicates(make_documents(spark, texts), chunk_bytes=50_000), "doc_id"
    ) == list(range(401))
    assert sum(tile_counts) < 3 * len(texts)


def test_threshold_is_inclusive_and_transitive_duplicates_keep_min_id(spark):
    letters = "a b c d e f g h i j k".split()
    texts = [
        " ".join(letters[:10]),
        "\t".join(letters[1:10]).upper(),
        " ".join(letters[1:]),
        "a b c d e f g h",
        "",
        "",
    ]
    docs = make_documents(spark, [*texts, texts[2]], ids=[5, 4, 3, 2, 1, 0, 3])
    assert collect_in_order(
        drop_near_duplicates(docs, shingle_words=1, threshold=0.9), "doc_id"
    ) == [3, 2, 1, 0]


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        PartEnum(3, Fraction(0))
