"""Check that queries match their reference SQL on the sample dataset."""

import duckdb
import pyarrow as pa
import pytest

from formline.llm import queries, statements
from formline.llm.line_templates import TemplateTreeConfig
from formline.llm.tables import SCHEMAS
from tests.llm import brute_force
from tests.support import assert_same_rows, read_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.repeated_passage_removal, statements.REPEATED_PASSAGE_REMOVAL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        assert_same_rows(
            query(spark, medium_dir).toArrow(), pa.table(connection.sql(sql))
        )


def test_personal_data_spans_match_well_formed_identifiers(spark, medium_dir):
    result_df = queries.personal_data_spans(spark, medium_dir).filter(
        "base_sha256 = sha2(spans, 256)"
    )
    expected = []
    for doc in read_rows(medium_dir, "documents"):
        spans = brute_force.find_seed_spans(doc["text"])
        counts = [
            [span[0] for span in spans].count(pii_type)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                ",".join(":".join(map(str, span)) for span in spans),
            )
        )
    assert sorted(result_df.drop("base_sha256").collect()) == sorted(expected)


def test_template_line_removal_matches_brute_force(spark, medium_dir):
    docs = read_rows(medium_dir, "documents")
    expected = brute_force.strip_template_lines(
        [doc["text"] for doc in docs], TemplateTreeConfig()
    )
    text_by_doc_id = dict(
        queries.template_line_removal(spark, medium_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert [text_by_doc_id[doc["doc_id"]] for doc in docs] == expected
