"""Queries that run each corpus operator on its full input table in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from formline.llm.decontamination import mark_contamination
from formline.llm.documents import text_or_empty
from formline.llm.exact_duplicates import lower_ascii, mark_exact_duplicates
from formline.llm.learning import is_held_out
from formline.llm.line_templates import remove_template_lines
from formline.llm.main_text import extract_main_text
from formline.llm.near_duplicates import group_near_duplicates
from formline.llm.personal_data import SEED_REGEXES, find_personal_data
from formline.llm.piece_model import PieceModel
from formline.llm.quality import fit_quality
from formline.llm.repeated_passages import remove_repeated_passages
from formline.llm.sentence_pieces import encode_pieces
from formline.llm.tables import read_table, read_training_labels
from formline.llm.toxicity import fit_toxicity


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components using a Jaccard threshold of 0.9 on three-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    ).drop("text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).drop("html")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a hash of the matched item ids, and its longest match."""
    annotated = mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("bigint")
    digest = sha2(array_join("item_ids", ","), 256)
    item_columns = (n_items.alias("n_items"), digest.alias("items_sha256"))
    return annotated.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated", "longest_match"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 35 words, and hash the remaining text."""
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed identifier counts by kind, a hash of the seed spans, and all spans as a string."""
    annotated = find_personal_data(_read_texts(spark, data_dir))
    seed_spans = F.filter("spans", lambda span: ~span["learned"])
    counts = [
        size(seed_spans) - size(array_remove(seed_spans["kind"], kind))
        for kind in SEED_REGEXES
    ]
    return annotated.select(
        "doc_id",
        *(
            count.cast("bigint").alias(f"n_{kind}")
            for kind, count in zip(SEED_REGEXES, counts)
        ),
        sha2(_format_spans(seed_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return remove_template_lines(_read_texts(spark, data_dir)).drop("removed_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the labels of the 20% holdout set."""
    docs = _read_texts(spark, data_dir)
    return _select_predictions(
        fit_quality(docs, read_training_labels(spark, data_dir, "quality")).score(docs)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with dictionaries trained without the labels of the 20% holdout set."""
    docs = _read_texts(spark, data_dir)
    return _select_predictions(
        fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic")).score(docs)
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with the default SentencePiece model and check whether the ids round-trip to its text."""
    return encode_pieces(
        _read_texts(spark, data_dir), PieceModel.load(spark), verify=True
    ).drop("text")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is kept after deduplication."""
    hashed_docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", sha2(lower_ascii(text_or_empty()), 256)
    )
    return mark_exact_duplicates(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
