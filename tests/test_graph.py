"""Check connected components and link chains against pure Python, using tiny batches so most edges span batches."""

import random
from collections import defaultdict

import pytest

from formline.operators.graph import connected_components, resolve_link_chains
from formline.queries.form import rival_groups
from formline.schema import ENTRY_KEY, RACE_KEY
from tests.support import assert_result_rows, read_rows, session_settings


@pytest.fixture
def tiny_batches(spark):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        yield


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


@pytest.mark.usefixtures("tiny_batches", "eager_splitting")
def test_connected_components_on_long_path_star_and_small_subgraphs(spark):
    rng = random.Random(3)
    path = [f"p{i}" for i in rng.sample(range(120), 120)]
    edges = [
        *zip(path, path[1:], strict=False),
        *(("hub", f"s{i}") for i in range(200)),
    ]
    edges += [("alone", "alone"), ("a", "b"), ("b", "a")]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges, "node string, neighbour string")
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert {
        frozenset(nodes) for nodes in nodes_by_component.values()
    } == find_connected_components(edges)


@pytest.mark.usefixtures("tiny_batches", "eager_splitting")
def test_resolves_long_and_branching_chains_to_their_roots(spark):
    parents = {0: None, 500: None} | {i: i - 1 for i in range(1, 60)}
    parents |= dict.fromkeys(range(100, 160), 30)
    links_df = spark.createDataFrame(
        list(parents.items()), "id long, next long"
    ).selectExpr("*", "id AS root")
    expected = [
        {"id": id_, "root": 0, "depth": id_ if id_ < 100 else 31}
        for id_ in parents
        if id_ != 500
    ]
    assert_result_rows(
        resolve_link_chains(links_df, locality=[]),
        [*expected, {"id": 500, "root": 500, "depth": 0}],
    )


@pytest.mark.usefixtures("eager_splitting")
def test_rival_groups_match_python_reference(spark, awkward_dir):
    keyed_rows = [
        row
        for row in read_rows(awkward_dir, "race_entries")
        if None not in (row[name] for name in ENTRY_KEY)
    ]
    edges = {
        (
            (row["race_date"].year, row["horse_name"]),
            tuple(row[name] for name in RACE_KEY),
        )
        for row in keyed_rows
    }
    groups = [
        sorted(node for node in component if len(node) == 2)
        for component in find_connected_components(edges)
    ]
    expected = [
        {
            "season": season,
            "horse_name": name,
            "group_name": group[0][1],
            "group_size": len(group),
        }
        for group in groups
        for season, name in group
    ]
    assert_result_rows(rival_groups(spark, awkward_dir), expected)
