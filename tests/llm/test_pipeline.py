"""Test that each pipeline stage affects only the documents it targets. The injected documents are synthetic."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from formline.llm.piece_model import PieceModel
from formline.llm.steps import materialize_to_scratch
from tests.llm.support import make_documents, collect_in_order, generate_words
from tests.support import read_rows


def test_each_stage_drops_only_targeted_documents_among_edge_cases(spark, medium_dir):
    rng = random.Random(10)
    clean_text, other_text, long_text = (
        " ".join(generate_words(rng, n_words)) for n_words in (200, 200, 50_000)
    )
    benchmark_text = read_rows(medium_dir, "benchmark")[0]["text"]
    texts = [
        clean_text,
        "you stupid worthless idiot",
        clean_text.upper(),
        f"{clean_text} more",
        f"{benchmark_text} {other_text[:200]}",
    ]
    texts += [None, "", other_text, other_text, long_text]
    docs = make_documents(spark, texts, ids=[0, 1, 2, 3, 4, 5, 6, 7, 7, None])
    docs = docs.withColumns(
        dict.fromkeys(
            ["score", "kept", "component_id", "contaminated", "group"], lit("own")
        )
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = materialize_to_scratch(stage(spark, docs, medium_dir), name)
        assert result.dtypes == docs.dtypes
        docs, ids_by_stage[name] = result, collect_in_order(result, "doc_id")
    assert ids_by_stage == {
        "toxicity": [0, 2, 3, 4, 5, 6, 7, 7, None],
        "exact_dedup": [2, 3, 4, 6, 7, None],
        "near_dedup": [2, 4, 6, 7, None],
        "decontamination": [2, 6, 7, None],
    }
    tokenized = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, medium_dir)
    assert collect_in_order(tokenized, "token_ids") == PieceModel.load(
        spark
    ).processor.encode([clean_text.upper(), "", other_text, long_text])


def test_pipeline_retains_most_documents_and_removes_duplicates(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert 140 < result.count() == result.select("token_ids").distinct().count() < 189


def test_pipeline_returns_no_rows_for_empty_input(spark, small_dir, tmp_path):
    for table in ("benchmark", "labels"):
        shutil.copy(f"{small_dir}/{table}.parquet", tmp_path)
    schema = pq.read_schema(f"{small_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
