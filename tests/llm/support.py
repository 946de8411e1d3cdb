"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame. IDs are sequential by default, and `row` holds the input position."""
    positions = range(len(texts))
    columns = {
        "doc_id": pa.array(positions if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "row": pa.array(positions, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_labels(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    """Create a labels DataFrame with sequential document IDs starting at 0."""
    labels = list(labels)
    columns = {
        "doc_id": pa.array(range(len(labels)), pa.int64()),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_in_order(df: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by `row`, as tuples or, for a single column, as plain values."""
    table = df.select("row", *columns).toArrow().sort_by("row")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(values) == 1 else list(zip(*values))


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words from a synthetic vocabulary of a few thousand words."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words
