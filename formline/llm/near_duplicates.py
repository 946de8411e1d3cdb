"""Near-duplicate detection: an exact Jaccard self-join on word shingles using PartEnum, then connected components.

1. Compute signatures for every document. Prune documents with too many unique signatures to have a match.
2. Collapse identical remaining texts into one node. Assign each node to the buckets of its rarest signatures.
3. Compare nodes that share a bucket, each against one task-sized chunk of the others. This is linear in
   the bucket size, and connects nearly all nodes in a family (a cluster of near duplicates).
4. In buckets that still span several components, compare the nodes outside the largest one with the rest.

Each task processes a tile of at most two chunks of nodes. When computing components, it skips nodes that are
already connected and does not enumerate pairs.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit, struct, when

from formline.functions.expressions import with_expressions, aliased_columns
from formline.llm.blocks import map_blocks
from formline.llm.documents import (
    DOCUMENT_KEY,
    attach,
    select_keyed_texts,
    deduplicate_by_group,
)
from formline.llm.partenum import PartEnum, compute_shingle_sets
from formline.llm.signature_screen import compute_signature_stats, find_candidate_keys
from formline.llm.steps import filter_unique_keys, materialize_to_scratch, workspace
from formline.llm.tiles import join_labels, list_links
from formline.llm.words import counts_to_segment_ids
from formline.operators.graph import connected_components
from formline.operators.joins import equi_join, lookup_join, prefilter_by_keys

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
CHUNK_BYTES = 1 << 20

# Per-node overhead added to each text's size, so that the byte limit also bounds the nodes per chunk.
_NODE_BYTES = 512

# Average number of seed nodes replicated to every chunk of a large family, so that its chunks share a label.
_SEEDS_PER_FAMILY = 8


class JaccardJoinResult(NamedTuple):
    """The result of a Jaccard join.

    Attributes:
        links: All pairs of distinct, similar texts, as `text_id`, `other_text_id` and `similarity`.
        members: Maps `doc_id` to `text_id` for at least every document that has a link or an exact duplicate.
    """

    links: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    chunk_bytes: int = CHUNK_BYTES,
) -> JaccardJoinResult:
    """Return all similar pairs, with the same arguments and edge-case handling as `group_near_duplicates`.

    Exact duplicates collapse into one text, but n near duplicates can produce about n * n / 2 links. To
    deduplicate, use the connected components instead.
    """
    scheme = _build_signature_scheme(shingle_words, threshold)
    texts = select_keyed_texts(docs)
    candidates = _find_candidate_texts(
        texts,
        materialize_to_scratch(compute_signature_stats(texts, scheme), "sets"),
        scheme,
    )
    nodes = _build_text_nodes(candidates)
    tiles = _build_cross_label_tiles(
        with_expressions(_select_rarest_buckets(nodes, scheme), label="node"),
        nodes,
        scheme,
        chunk_bytes,
    )
    links = _compare(
        tiles,
        nodes,
        partial(list_links, scheme),
        "text_id long, other_text_id long, similarity double",
    )
    members = lookup_join(
        candidates.drop("text"), nodes, ["digest"], "inner", spread_by=DOCUMENT_KEY
    )
    return JaccardJoinResult(
        links.distinct(), members.selectExpr("doc_id", "node AS text_id")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Link documents with similar shingle sets and label each document with its connected component.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle forms a
    single shingle. Null texts and texts without words are never linked. Rows are compared by text, so a repeated
    row is a duplicate, and two texts with the same id are two documents. Null ids are ignored when choosing a
    component's id.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for a link, interpreted as an exact decimal.
        chunk_bytes: Roughly half the bytes of text that a task compares at a time. Does not affect the result.

    Returns:
        The input rows with `n_shingles`, `component_id` (the component's smallest id) and `component_size`.
    """
    members = _assign_document_components(
        docs, _build_signature_scheme(shingle_words, threshold), chunk_bytes
    )

    def build_result(member: Column) -> Column:
        component_id = when(member["component"].isNull(), col("doc_id")).otherwise(
            member["component_id"]
        )
        return struct(
            coalesce(member["n_shingles"], lit(0)).alias("n_shingles"),
            component_id.alias("component_id"),
            coalesce(member["component_size"], lit(1)).alias("component_size"),
        )

    return attach(docs, members, build_result)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Keep only the document with the smallest id in each component of `group_near_duplicates`."""
    members = _assign_document_components(
        docs, _build_signature_scheme(shingle_words, threshold), chunk_bytes
    )
    linked_members = members.filter("component IS NOT NULL")
    return deduplicate_by_group(
        docs,
        linked_members.selectExpr(
            *DOCUMENT_KEY, "component AS group", "doc_id <=> component_id AS leads"
        ),
    )


def _build_signature_scheme(shingle_words: int, threshold: float) -> PartEnum:
    return PartEnum(shingle_words, Fraction(threshold).limit_denominator(1_000_000))


def _assign_document_components(
    docs: DataFrame, scheme: PartEnum, chunk_bytes: int
) -> DataFrame:
    """Return `n_shingles` for each `DOCUMENT_KEY` that has shingles.

    Linked documents also get their `component`, `component_id` and `component_size`.
    """
    with workspace(docs.sparkSession, "near-duplicates") as persist_result:
        signature_stats = materialize_to_scratch(
            compute_signature_stats(select_keyed_texts(docs), scheme), "sets"
        )
        candidates = _find_candidate_texts(
            select_keyed_texts(docs), signature_stats, scheme
        )
        nodes = _build_text_nodes(candidates)
        buckets = _select_rarest_buckets(nodes, scheme)

        find_links = partial(
            _compare,
            nodes=nodes,
            work=partial(join_labels, scheme),
            schema="node bigint, neighbour bigint",
        )
        family_links = find_links(_build_family_tiles(buckets, nodes, chunk_bytes))
        labels = family_links.groupBy("node").agg(
            *aliased_columns(label="min(neighbour)")
        )
        cross_label_links = find_links(
            _build_cross_label_tiles(
                buckets.join(labels, "node"), nodes, scheme, chunk_bytes
            )
        )
        links = family_links.union(cross_label_links).filter("node != neighbour")
        components = connected_components(
            links.selectExpr("string(node)", "string(neighbour)")
        )

        node_components = nodes.drop("text").join(
            components.selectExpr("bigint(node)", "bigint(component)"), "node", "left"
        )
        node_components = materialize_to_scratch(
            with_expressions(node_components, component="coalesce(component, node)"),
            "placed-nodes",
        )
        component_stats = node_components.groupBy("component").agg(
            *aliased_columns(component_id="min(least_id)", component_size="sum(copies)")
        )
        component_stats = materialize_to_scratch(
            component_stats.filter("component_size > 1"), "components"
        )
        text_components = lookup_join(
            node_components, component_stats, ["component"], "inner", spread_by=["node"]
        )
        members = lookup_join(
            candidates.drop("text"),
            text_components,
            ["digest"],
            "inner",
            spread_by=DOCUMENT_KEY,
        )
        stats_by_document = signature_stats.unionByName(
            members, allowMissingColumns=True
        ).groupBy(*DOCUMENT_KEY)
        return persist_result(
            stats_by_document.agg(
                *(
                    F.max(name).alias(name)
                    for name in ("n_shingles", *component_stats.columns)
                )
            )
        )


def _find_candidate_texts(
    texts: DataFrame, signature_stats: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return the texts that pass the signature prefilter, each with its SHA-256 `digest`."""
    candidate_keys = materialize_to_scratch(
        find_candidate_keys(texts, signature_stats, scheme), "suspect-keys"
    )
    candidates = equi_join(
        prefilter_by_keys(texts, DOCUMENT_KEY, candidate_keys),
        candidate_keys,
        DOCUMENT_KEY,
        "semi",
        match_nulls=True,
    )
    return materialize_to_scratch(
        with_expressions(candidates, digest="unhex(sha2(text, 256))"), "suspects"
    )


def _build_text_nodes(candidates: DataFrame) -> DataFrame:
    """Deduplicate texts by digest and assign each a unique `node` id."""
    nodes = candidates.groupBy("digest").agg(
        *aliased_columns(least_id="min(doc_id)", copies="count(*)", text="first(text)")
    )
    nodes_with_ids = with_expressions(
        nodes,
        node="monotonically_increasing_id()",
        bytes=f"octet_length(text) + {_NODE_BYTES}L",
    )
    return materialize_to_scratch(nodes_with_ids, "nodes")


def _compute_signatures(nodes: DataFrame, scheme: PartEnum) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        columns = scheme.signatures(batch["text"])
        return columns | {"node": batch["node"].take(columns["row"])}

    return map_blocks(
        nodes.select("node", "text"),
        compute_batch_signatures,
        "node bigint, band int, needed int, signature bigint",
    )


def _select_rarest_buckets(nodes: DataFrame, scheme: PartEnum) -> DataFrame:
    """Pair each `node` with every `bucket` of its rarest signatures, and that bucket's smallest node as `family`.

    A bucket id hashes the set of nodes that have a signature, so the many signatures shared by two near
    duplicates collapse into one bucket.
    """
    with workspace(nodes.sparkSession, "buckets") as persist_result:
        signatures = materialize_to_scratch(
            _compute_signatures(nodes, scheme), "signatures"
        )
        shared_signatures = signatures.groupBy("signature").agg(
            *aliased_columns(
                holders="count(*)", bucket="bit_xor(xxhash64(node))", family="min(node)"
            )
        )
        shared_signatures = materialize_to_scratch(
            shared_signatures.filter("holders > 1"), "shared-signatures"
        )
        signature_buckets = lookup_join(
            signatures, shared_signatures, ["signature"], spread_by=["node"]
        )
        signature_counts = signature_buckets.groupBy(
            "node", "band", "needed", "holders", "bucket", "family"
        ).count()
        rarity_window = Window.partitionBy("node", "band").orderBy(
            asc_nulls_first("holders"), "bucket"
        )
        ranked = signature_counts.withColumn(
            "rarer", F.sum("count").over(rarity_window) - col("count")
        )
        return persist_result(
            ranked.filter("holders > 1 AND rarer < needed").select(
                "node", "bucket", "family"
            )
        )


def _build_family_tiles(
    buckets: DataFrame, nodes: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Assign each node to one chunk of one family, and replicate a few seed nodes to all of the family's chunks."""
    members = buckets.groupBy("node").agg(
        *aliased_columns(family="min(family)", buckets="collect_set(bucket)")
    )
    sizes = aliased_columns(
        chunks=f"int(ceil(sum(bytes) / {chunk_bytes}))", members="count(*)"
    )
    seeded = with_expressions(
        _with_family_aggregates(members, nodes, sizes),
        label="node",
        seed=f"pmod(xxhash64(node), members) < {_SEEDS_PER_FAMILY}",
    )
    chunked = with_expressions(
        seeded,
        chunk="explode(if(seed, sequence(0, chunks - 1), array(pmod(hash(node), chunks))))",
    )
    return with_expressions(chunked, facing="chunk")


def _build_cross_label_tiles(
    labeled_buckets: DataFrame, nodes: DataFrame, scheme: PartEnum, chunk_bytes: int
) -> DataFrame:
    """Build tiles that cover every pair of nodes with a shared bucket and different labels.

    Each bucket is assigned to the family identified by its most frequent label. Nodes with that label form the
    family's `core`. Core chunks are numbered last and are never compared with each other.
    """
    labeled_buckets = materialize_to_scratch(
        labeled_buckets.drop("family"), "labelled-buckets"
    )
    label_counts_by_bucket = (
        labeled_buckets.groupBy("bucket", "label").count().groupBy("bucket")
    )
    multi_label_buckets = label_counts_by_bucket.agg(
        *aliased_columns(family="max(struct(count, label)).label", labels="count(*)")
    ).filter("labels > 1")
    members = lookup_join(
        labeled_buckets,
        materialize_to_scratch(multi_label_buckets, "divided-buckets"),
        ["bucket"],
        "inner",
        spread_by=["node"],
    )
    members = materialize_to_scratch(
        members.groupBy("family", "node", "label").agg(
            *aliased_columns(buckets="collect_set(bucket)")
        ),
        "members",
    )
    sizes = aliased_columns(
        rim=f"int(ceil(sum(if(label = family, 0, bytes)) / {chunk_bytes}))",
        core=f"int(ceil(sum(if(label = family, bytes, 0)) / {chunk_bytes}))",
    )
    return with_expressions(
        _with_family_aggregates(
            _prune_unmatchable_members(members, nodes, scheme), nodes, sizes
        ).filter("rim > 0"),
        seed="label != family",
        chunk="if(label = family, rim + pmod(hash(node), core), pmod(hash(node), rim))",
        facing="explode(sequence(0, if(label = family, rim, rim + core) - 1))",
    )


def _with_family_aggregates(
    members: DataFrame, nodes: DataFrame, sizes: list[Column]
) -> DataFrame:
    """Compute the `sizes` aggregates per family and join them back to each member."""
    members = materialize_to_scratch(
        members.join(nodes.select("node", "bytes"), "node"), "families"
    )
    family_stats = materialize_to_scratch(
        members.groupBy("family").agg(*sizes), "family-sizes"
    )
    return lookup_join(members, family_stats, ["family"], "inner", spread_by=["node"])


def _prune_unmatchable_members(
    members: DataFrame, nodes: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Drop members that have too many unshared shingles to reach the similarity threshold.

    Texts dominated by the same boilerplate share signatures without being similar, and would otherwise all be
    compared pairwise.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingles, sizes = compute_shingle_sets(batch["text"], scheme.shingle_words)
        row_indices = counts_to_segment_ids(sizes)
        return {
            "node": batch["node"].take(row_indices),
            "size": sizes[row_indices],
            "shingle": shingles.view(np.int64),
        }

    texts = nodes.select("node", "text").join(members.select("node"), "node", "semi")
    unshared_shingles = filter_unique_keys(
        map_blocks(texts, explode_shingles, "node bigint, size bigint, shingle bigint"),
        ["shingle"],
    )
    is_unmatchable = f"(size - count) * {scheme.threshold.denominator} < size * {scheme.threshold.numerator}"
    return members.join(
        unshared_shingles.groupBy("node", "size").count().filter(is_unmatchable),
        "node",
        "anti",
    )


def _compare(
    tiles: DataFrame,
    nodes: DataFrame,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group the texts by tile and apply `work` to each group."""
    tile_key = (
        "family",
        "least(chunk, facing) AS low",
        "greatest(chunk, facing) AS high",
    )
    members = tiles.selectExpr(*tile_key, "chunk", "seed", "node", "label", "buckets")
    grouped = members.join(nodes.select("node", "text"), "node").groupBy(
        "family", "low", "high"
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return work(tile)

    return materialize_to_scratch(grouped.applyInArrow(process_tile, schema), "links")
