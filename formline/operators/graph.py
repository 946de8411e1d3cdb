"""Connected components and link chain resolution for graphs of any size and depth.

Both algorithms first run locally within each Arrow batch, which has a bounded row count, then run
distributed iterations only on links that cross batches. Each iteration is materialized to scratch storage.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formline.functions.expressions import with_expressions, aliased_columns
from formline.operators.joins import lookup_join, prefilter_by_keys
from formline.operators.skew import find_hot_keys, get_shuffle_partitions
from formline.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the ID of its connected `component`.

    Each batch of edges is contracted to stars centred on the node with the lowest random priority. If a
    node appears in several batches, its centres are linked in a smaller graph, which is contracted in
    turn. This is randomised contraction (Bögeholz et al., 2020): the expected number of levels is
    logarithmic at worst, and two or three when related edges are co-located.

    Args:
        edges_df: Edges with non-null string columns `node` and `neighbour`.
    """
    levels = []
    for level in count():
        stars_df = edges_df.mapInPandas(
            _make_star_contraction_fn(level), "node string, centre string"
        )
        stars_df = materialize(stars_df, "stars")
        components_df = stars_df.groupBy("node").agg(
            *aliased_columns(component="min(centre)")
        )
        levels.append((stars_df, components_df))
        cross_edges_df = lookup_join(
            stars_df, components_df, ["node"], "inner", spread_by=["centre"]
        ).where("centre != component")
        cross_edges_df = materialize(
            cross_edges_df.selectExpr(
                "centre AS node", "component AS neighbour"
            ).distinct(),
            "bridges",
        )
        if cross_edges_df.isEmpty():
            break
        # Sorting co-locates each node's edges while still splitting high-degree nodes across tasks.
        edges_df = cross_edges_df.union(
            cross_edges_df.select("neighbour", "node")
        ).orderBy("node", "neighbour")

    _, labels_df = levels.pop()
    for stars_df, components_df in reversed(levels):
        parent_labels_df = labels_df.toDF("component", "merged")
        merged_df = lookup_join(
            components_df,
            parent_labels_df,
            ["component"],
            spread_by=["node"],
            hot=find_hot_keys(stars_df, ["centre"]),
        )
        labels_df = merged_df.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels_df


def resolve_link_chains(links_df: DataFrame, locality: Sequence[str]) -> DataFrame:
    """Resolve acyclic link chains by pointer jumping, which doubles the distance covered in each iteration.

    Args:
        links_df: Rows with a unique bigint `id`, a nullable `next` id, and `root`, any value describing the row.
        locality: Sort columns that co-locate the rows of a chain.

    Returns:
        The input with `next` dropped, `depth` set to the number of links followed, and the chain's last `root`.
    """
    initial_df = _sort_into_even_partitions(
        links_df.selectExpr("*", "0L AS depth"), [*locality, "id"]
    )
    state_df = materialize(
        initial_df.mapInArrow(_make_pointer_jump_fn(), initial_df.schema.toNullable()),
        "chains",
    )
    resolved_dfs = []
    while not (unresolved_df := state_df.where("next IS NOT NULL")).isEmpty():
        candidates_df = prefilter_by_keys(
            reduce(DataFrame.union, resolved_dfs, state_df),
            ["id"],
            unresolved_df.select("next"),
        )
        successors_df = candidates_df.selectExpr(
            "id AS next", "struct(next, depth, root) AS ahead"
        )
        advanced_df = with_expressions(
            lookup_join(unresolved_df, successors_df, ["next"], spread_by=["id"]),
            next="ahead.next",
            depth="depth + 1 + ahead.depth",
            root="ahead.root",
        )
        resolved_dfs.append(state_df.where("next IS NULL"))
        state_df = materialize(advanced_df.drop("ahead"), "chains")
    return reduce(DataFrame.union, resolved_dfs, state_df).drop("next")


def _sort_into_even_partitions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort into evenly sized range partitions. The explicit count stops AQE from coalescing well-compressed ones."""
    return df.repartitionByRange(
        get_shuffle_partitions(df), *columns
    ).sortWithinPartitions(*columns)


def _make_star_contraction_fn(seed: int):
    def contract_to_stars(batches):
        for edges in batches:
            codes, nodes = pd.factorize(
                np.concatenate([edges["node"], edges["neighbour"]])
            )
            priority_order = np.argsort(
                pd.util.hash_array(nodes, hash_key=f"{seed:016d}", categorize=False)
            )
            nodes = nodes[priority_order]
            endpoints = np.argsort(priority_order)[codes].reshape(2, -1)
            centre = np.arange(len(nodes))
            while (centre[endpoints[0]] != centre[endpoints[1]]).any():
                np.minimum.at(
                    centre, centre[endpoints].max(axis=0), centre[endpoints].min(axis=0)
                )
                while (centre != centre[centre]).any():
                    centre = centre[centre]
            yield pd.DataFrame({"node": nodes, "centre": nodes[centre]})

    return contract_to_stars


def _make_pointer_jump_fn():
    def jump_pointers(batches):
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            while (
                next_indices := pc.index_in(columns["next"], columns["id"])
            ).null_count < len(batch):
                updates = {
                    name: columns[name].take(next_indices)
                    for name in ("next", "root", "depth")
                }
                updates["depth"] = pc.add(pc.add(columns["depth"], 1), updates["depth"])
                columns |= {
                    name: pc.if_else(next_indices.is_valid(), value, columns[name])
                    for name, value in updates.items()
                }
            yield pa.record_batch(columns)

    return jump_pointers
