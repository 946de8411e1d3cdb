"""Test every operator with nulls, empty and very long texts, duplicates, column name conflicts and empty input."""

import random
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from formline.llm.decontamination import mark_contamination
from formline.llm.exact_duplicates import mark_exact_duplicates
from formline.llm.line_templates import remove_template_lines
from formline.llm.main_text import extract_main_text
from formline.llm.near_duplicates import group_near_duplicates
from formline.llm.personal_data import find_personal_data
from formline.llm.piece_model import PieceModel
from formline.llm.quality import fit_quality
from formline.llm.repeated_passages import remove_repeated_passages
from formline.llm.sentence_pieces import decode_pieces, encode_pieces
from formline.llm.toxicity import fit_toxicity
from tests.llm.support import make_documents, make_labels, generate_words

LONG_TEXT = " ".join(generate_words(random.Random(0), 60_000)) + " " + "x" * 30_000
IDS = [1, 2, 3, 4, 4, 4, None, None, 5]
TEXTS = [
    None,
    "",
    " \n",
    "Red fox",
    "Red fox",
    "grey owl",
    "red FOX",
    "Tan elk",
    LONG_TEXT,
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "_key _finding _fields _matched text_hash group leads count start node label digest length word a.b".split()


def quoted_items(docs):
    benchmark = docs.sparkSession.createDataFrame(
        [(1, "red fox"), (2, None), (None, "owl")], "item_id long, text string"
    )
    return mark_contamination(docs, benchmark)


def toxicity(docs):
    return fit_toxicity(
        docs, make_labels(docs.sparkSession, [None, 0, 0, 0, 0, 0])
    ).score(docs)


def quality(docs):
    return fit_quality(
        docs, make_labels(docs.sparkSession, [None, 0, 0, 0, 1, 1])
    ).score(docs, reject_share=1 / 3)


def round_trip(docs):
    model = PieceModel.load(docs.sparkSession)
    return decode_pieces(encode_pieces(docs, model), model)


NON_NULL_TEXTS = [text or "" for text in TEXTS]

# Each case is (operator, output column, expected values for the rows above).
OPERATORS = [
    (mark_exact_duplicates, "keep_id", [2, 2, 3, 4, 4, 4, 4, None, 5]),
    (group_near_duplicates, "component_id", [1, 2, 3, 4, 4, 4, 4, None, 5]),
    (remove_repeated_passages, "n_words", [0, 0, 0, 2, 2, 2, 2, 2, 60_001]),
    (remove_template_lines, "text", NON_NULL_TEXTS),
    (quoted_items, "n_hit", [0, 0, 0, 2, 2, 1, 2, 0, 0]),
    (find_personal_data, "spans", [[]] * 9),
    (extract_main_text, "n_chars", [0, 0, 0, 7, 7, 8, 7, 7, len(LONG_TEXT)]),
    (toxicity, "predicted", [0] * 9),
    (quality, "predicted", [0, 0, 0, 1, 1, 1, 1, 1, 1]),
    (round_trip, "text", NON_NULL_TEXTS),
]
OPERATOR_CASES = pytest.mark.parametrize(
    "operator, column, expected",
    OPERATORS,
    ids=[case[0].__name__ for case in OPERATORS],
)


@pytest.fixture(scope="module")
def results(spark) -> dict[tuple, Future]:
    """Futures of (input columns, result) keyed by (operator, row count), run concurrently to save planning time."""

    def run_operator(operator, column: str, n_rows: int) -> tuple:
        extra_columns = dict.fromkeys(
            [*CONFLICTING_COLUMNS, *{column} - {"text"}], lit("own")
        )
        docs = make_documents(spark, TEXTS[:n_rows], IDS[:n_rows]).withColumns(
            {**extra_columns, "html": col("text")}
        )
        return docs.columns, operator(docs).toArrow().sort_by("row")

    cases = product(OPERATORS, (len(TEXTS), 0))
    with ThreadPoolExecutor(5) as pool:
        return {
            (operator, n_rows): pool.submit(run_operator, operator, column, n_rows)
            for (operator, column, _), n_rows in cases
        }


@OPERATOR_CASES
def test_handles_edge_case_rows_and_preserves_other_columns(
    results, operator, column, expected
):
    input_columns, result = results[operator, len(TEXTS)].result()
    assert result[column].to_pylist() == expected
    assert result["doc_id"].to_pylist() == IDS
    assert result.column_names[: len(input_columns)] == input_columns
    assert len(set(result.column_names)) == result.num_columns
    assert all(set(result[name].to_pylist()) == {"own"} for name in CONFLICTING_COLUMNS)


@OPERATOR_CASES
def test_empty_input_returns_no_rows(results, operator, column, expected):
    assert results[operator, 0].result()[1][column].to_pylist() == []
