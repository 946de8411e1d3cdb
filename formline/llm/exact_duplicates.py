"""Exact deduplication by progressive refinement, using only DataFrame operations.

Documents are grouped by length, those that share a length are grouped by a prefix hash, and only
the remaining candidates are grouped by a full-text hash. Every grouping is a count with map-side
partial aggregation, and every group lookup salts its hot keys.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from formline.llm.documents import (
    DOCUMENT_KEY,
    attach,
    select_keyed_texts,
    deduplicate_by_group,
)
from formline.llm.steps import materialize_to_scratch, workspace
from formline.operators.joins import lookup_join, prefilter_by_keys
from formline.operators.skew import find_hot_keys

PREFIX_CHARS = 256

_PREFIX_KEY = ("length", "prefix_hash")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Group documents with identical text after ASCII lowercasing, and mark the highest id in each group as kept.

    Null and empty texts are equal. Fully duplicated rows count toward the group size like any other duplicate.
    A null id sorts lowest and is kept only if the group has no other id.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        prefix_chars: Number of leading characters in the prefix hash. Does not affect the result.

    Returns:
        The input rows with `keep_id`, `group_size` and `kept`, which is true when `keep_id` is the row's own id.
    """

    def build_output(group: Column) -> Column:
        keep_id = when(group.isNull(), col("doc_id")).otherwise(group["keep_id"])
        return struct(
            keep_id.alias("keep_id"),
            coalesce(group["group_size"], lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    return attach(docs, _find_exact_duplicates(docs, prefix_chars), build_output)


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the documents that `mark_exact_duplicates` marks as kept, with repeated rows deduplicated."""
    memberships = _find_exact_duplicates(docs, prefix_chars).selectExpr(
        *DOCUMENT_KEY, "digest AS group", "doc_id <=> keep_id AS leads"
    )
    return deduplicate_by_group(docs, memberships)


def _find_exact_duplicates(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """Return the `DOCUMENT_KEY`, `digest`, `keep_id` and `group_size` of each document that has a duplicate."""
    prefix = lower_ascii(substring("text", 1, prefix_chars))
    texts = select_keyed_texts(docs).withColumns(
        {"length": octet_length("text"), "prefix_hash": xxhash64(prefix)}
    )
    with workspace(docs.sparkSession, "copies") as materialize:
        fingerprints = materialize_to_scratch(texts.drop("text"), "outlines")
        shared_lengths = materialize_to_scratch(
            _find_duplicate_keys(fingerprints, "length"), "shared-lengths"
        )
        length_matches = lookup_join(
            fingerprints, shared_lengths, ["length"], "semi", spread_by=DOCUMENT_KEY
        )
        shared_prefixes = materialize_to_scratch(
            _find_duplicate_keys(length_matches, *_PREFIX_KEY), "shared-openings"
        )

        hot_keys = find_hot_keys(fingerprints, _PREFIX_KEY)
        candidates = lookup_join(
            prefilter_by_keys(texts, _PREFIX_KEY, shared_prefixes),
            shared_prefixes,
            _PREFIX_KEY,
            "semi",
            spread_by=DOCUMENT_KEY,
            hot=hot_keys,
        )
        digest = unhex(sha2(lower_ascii(col("text")), 256))
        digests = materialize_to_scratch(
            candidates.select(*DOCUMENT_KEY, digest.alias("digest")), "digests"
        )
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        groups = materialize_to_scratch(groups.filter("group_size > 1"), "groups")
        return materialize(
            lookup_join(
                digests, groups, ["digest"], "inner", spread_by=DOCUMENT_KEY
            ).distinct()
        )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)
