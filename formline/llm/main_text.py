"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Each node is scored by its density: characters per tag, penalized by its proportion of links. The node with
the highest sum of child densities is the main content node. The minimum density on the path from that node
to the body is the threshold that other subtrees must reach to be selected as content too.

Density cannot distinguish a long user comment from the article, so elements marked up as boilerplate (menus,
ads, comments and so on) contribute to the densities but are never selected.
"""

import math
from collections import defaultdict
from itertools import dropwhile, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from formline.llm.blocks import as_bytes, make_block_udf
from formline.llm.page_tree import HEADING_TAGS, Node, parse_page

MIN_SHARE = 0.3

# Elements that appear within an article but never contain a whole one.
_PROSE_TAGS = HEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre figure table thead tbody".split()
)


def extract_main_text(pages: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Extract the main text of each page without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with line
    feeds in document order. A `<br>` ends a block. Unclosed, unmatched and deeply nested tags are tolerated.
    Null and boilerplate-only pages yield empty text. Ties in density sum resolve to the first node.

    Args:
        pages: DataFrame with an `html` column.
        min_share: Minimum density and density sum of an additional subtree, relative to the main content node.

    Returns:
        The input rows with `text` and `n_chars`, its length in code points.
    """

    def extract_batch(batch: pa.Array) -> list[str]:
        return [
            extract_page_text(html.decode(errors="replace"), min_share)
            for html in as_bytes(batch)
        ]

    extracted = pages.withColumn(
        "text", make_block_udf(extract_batch, "string")("html")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(html: str, min_share: float = MIN_SHARE) -> str:
    """Extract the main text of a single page."""
    nodes = parse_page(html)
    body = nodes[0]
    candidates = _find_content_nodes(nodes)
    densities = {node: composite_density(node, body) for node in candidates}
    density_sums = defaultdict(float)
    for node in candidates[1:]:
        density_sums[node.parent] += densities[node]

    path = list(
        dropwhile(
            lambda node: node.tag in _PROSE_TAGS,
            _path_to_body(max(candidates, key=density_sums.__getitem__)),
        )
    )
    article = next((node for node in path if node.tag == "article"), None)
    if article:
        selected = {article}
    else:
        selected = {
            path[0],
            *_find_additional_subtrees(
                candidates, path, densities, density_sums, min_share
            ),
            *_find_lead_nodes(candidates, path),
        }
    for node in candidates:
        if node.parent in selected:
            selected.add(node)
    return "\n".join(node.text for node in candidates if node.text and node in selected)


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, scaled by a log factor that penalizes links in the node and in the whole page."""
    if not node.chars:
        return 0.0
    tag_count = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_weight = (
        node.chars / non_link_chars * node.link_chars
        + max(body.link_chars, 1) / body.chars * node.chars
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tag_count / max(node.link_tags, 1)
    )
    return (
        node.chars
        / tag_count
        * math.log(inverse_link_ratio, math.log(link_weight + math.e))
    )


def _find_content_nodes(nodes: list[Node]) -> list[Node]:
    """Return the body and all nodes that contain text outside boilerplate elements and link lists.

    Boilerplate markers are ignored on layout wrappers, which contain the `main` element or most of the page
    including its headline. They are also ignored on a nested `header` that has the headline and no links.
    """
    body = nodes[0]
    layout_wrappers = set()
    h1_ancestors = set()
    for node in reversed(nodes[1:]):
        if node.tag == "h1" or node in h1_ancestors:
            h1_ancestors.add(node.parent)
        if (
            node.tag == "main"
            or node in layout_wrappers
            or (node in h1_ancestors and 2 * node.chars > body.chars)
        ):
            layout_wrappers.update((node, node.parent))
    non_boilerplate = {body}
    for node in nodes[1:]:
        is_menu = (
            node.tag not in ("", "p")
            and node.link_tags >= 3
            and node.link_chars > 0.8 * node.chars
        )
        is_content_header = (
            node.tag == "header"
            and node in h1_ancestors
            and node.parent is not body
            and not node.link_tags
        )
        if node.parent in non_boilerplate and (
            node in layout_wrappers or is_content_header or not (node.marked or is_menu)
        ):
            non_boilerplate.add(node)
    content_nodes = {body}
    for node in reversed(nodes[1:]):
        if node in content_nodes or (node.text and node in non_boilerplate):
            content_nodes.update((node, node.parent))
    return [node for node in nodes if node in content_nodes]


def _path_to_body(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _find_additional_subtrees(
    nodes: list[Node],
    path: list[Node],
    densities: dict,
    density_sums: dict,
    min_share: float,
) -> set[Node]:
    """Return the subtrees branching off `path` that are dense and large enough, or continue the main content."""
    main_node, path_nodes = path[0], set(path)
    threshold = max(
        min(densities[node] for node in path), min_share * densities[main_node]
    )

    def is_dense(node: Node) -> bool:
        return (
            node.tags > 1
            and densities[node] >= threshold
            and density_sums[node] >= min_share * density_sums[main_node]
        )

    def is_continuation(node: Node) -> bool:
        has_same_markup = (node.tag, node.classes) == (
            main_node.tag,
            main_node.classes,
        ) and (node.classes or node.tag == "section")
        return node.parent is main_node.parent and bool(
            has_same_markup or (node.tag in _PROSE_TAGS and len(path) > 2)
        )

    branches = (
        node
        for node in nodes[1:]
        if node.parent in path_nodes and node not in path_nodes
    )
    return {node for node in branches if is_dense(node) or is_continuation(node)}


def _find_lead_nodes(nodes: list[Node], path: list[Node]) -> set[Node]:
    """Return the headline, which is too short to qualify by density, and the nodes between it and the main content.

    Starts at an `h1` in the main content node's container, falling back to the headings directly before that node.
    """
    preceding = nodes[: nodes.index(path[0])]
    if len(path) > 2:
        preceding_in_container = preceding[nodes.index(path[1]) :]
        h1_indices = [
            index
            for index, node in enumerate(preceding_in_container)
            if node.tag == "h1"
        ]
        if h1_indices and not any(node.tag == "h1" for node in nodes[len(preceding) :]):
            return set(preceding_in_container[h1_indices[-1] :])
    return set(
        takewhile(
            lambda text_node: text_node.parent.tag in HEADING_TAGS,
            (node for node in reversed(preceding) if node.text),
        )
    )
