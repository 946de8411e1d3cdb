"""Test that exact deduplication distinguishes duplicates from texts that only share a length or prefix."""

from formline.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import make_documents, collect_in_order


def test_separates_distinct_texts_at_each_stage_and_ignores_only_ascii_case(spark):
    texts = ["abcd", "ABCD", "abce", "xbcd", "abc", "abcd ", "Éa", "éa", "éA", "aBcD"]
    marked = mark_exact_duplicates(make_documents(spark, texts), prefix_chars=2)
    assert collect_in_order(marked, "keep_id") == [9, 9, 2, 3, 4, 5, 6, 8, 8, 9]
    assert collect_in_order(marked, "group_size") == [3, 3, 1, 1, 1, 1, 1, 2, 2, 3]
    assert collect_in_order(marked.filter("NOT kept"), "doc_id") == [0, 1, 7]


def test_salting_preserves_skewed_duplicate_group(spark, eager_splitting):
    texts = ["same" if i % 3 == 0 else f"{i:04}" for i in range(300)]
    expected = [
        (297, 100) if text == "same" else (i, 1) for i, text in enumerate(texts)
    ]
    assert (
        collect_in_order(
            mark_exact_duplicates(make_documents(spark, texts)), "keep_id", "group_size"
        )
        == expected
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    docs = make_documents(
        spark,
        ["a", "A", "a", "b", "b", None, "", "c"],
        ids=[1, 7, 7, None, None, 2, 3, 7],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_in_order(deduplicated, "doc_id", "text") == [
        (7, "A"),
        (None, "b"),
        (3, ""),
        (7, "c"),
    ]
