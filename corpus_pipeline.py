"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage consumes the full output of the previous one. All but the last only filter rows of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession

from formline.llm.decontamination import drop_contaminated
from formline.llm.exact_duplicates import drop_exact_duplicates
from formline.llm.near_duplicates import drop_near_duplicates
from formline.llm.piece_model import PieceModel
from formline.llm.sentence_pieces import encode_pieces
from formline.llm.steps import workspace
from formline.llm.tables import read_table, read_training_labels
from formline.llm.toxicity import fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the dataset's labels and drop the documents it flags."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "toxic"),
    )
    return model.drop_toxic(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one document per group."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the dataset's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with SentencePiece token ids."""
    return encode_pieces(docs, PieceModel.load(spark)).drop("text")


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_contaminated),
    ("tokenization", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on a dataset folder's `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with workspace(spark, name) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
