"""Parse XML result charts with `from_xml` and flatten them to one row per entry, without a shuffle."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, from_xml, when
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from formline.functions.expressions import with_expressions, quoted
from formline.sources.selector import STANDARD_SELECTOR, FieldPath, Selector

IS_CHART_FILE = "endswith(file_path, '.xml')"

# Matches the flattened rows that represent a malformed file rather than an entry.
IS_MALFORMED_FILE = "entry_seq IS NULL"

_VALUE_TAG = "#text"
_CORRUPT_RECORD_COLUMN = "#corrupt"
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "attributePrefix": "@",
    "valueTag": _VALUE_TAG,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "ignoreSurroundingSpaces": "false",
}

# Regex fragments for a chart that needs no normalization: upper-case names, and only comments around the root.
_NAME_PATTERN = r"[A-Z_][A-Z0-9_.-]*+"
_ATTRIBUTES_PATTERN = rf"""(?:\s++{_NAME_PATTERN}=(?:"[^"<]*+"|'[^'<]*+'))*+\s*+"""
_COMMENT_PATTERN = r"(?><!--.*?-->)"
_DECLARATION_PATTERN = (
    r"""<\?xml version=["']1\.0["'](?: encoding=["'][\w-]++["'])?+ ?\?>"""
)
_CDATA_PATTERN = r"(?><!\[CDATA\[.*?\]\]>)"

# The two characters that XML forbids but `from_xml` accepts.
_NON_CHARACTERS = ("\ufffe", "\uffff")


def parse_charts(files_df: DataFrame, selector: Selector) -> DataFrame:
    """Parse `content`, adding a `malformed` flag, the selector's root and track columns, and `races`.

    `races` holds the selected fields of each RACE, and is null for a malformed file. Within it, every
    child tag is an array, since any element may repeat, and attribute names are prefixed with `@`.
    """
    root = _Element.covering(selector)
    schema = root.data_type().add(_CORRUPT_RECORD_COLUMN, StringType())
    chart = from_xml(_normalize_xml(col("content"), root), schema, _XML_OPTIONS)
    parsed_df = with_expressions(
        files_df.withColumn("_chart", chart),
        _chart=f"if(_chart.`{_CORRUPT_RECORD_COLUMN}` IS NULL, _chart, NULL)",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_chart)",
        "_chart IS NULL AS malformed",
        *root.select("_chart", selector.paths().chart),
        "if(_chart IS NULL, NULL, coalesce(_chart.RACE, array())) AS races",
    )


def flatten_charts(
    files_df: DataFrame, selector: Selector = STANDARD_SELECTOR
) -> DataFrame:
    """Flatten each `.xml` file to one row of raw strings per RACE/ENTRY, repeating the chart and race values.

    An empty or malformed file produces a single row containing only its path (see
    IS_MALFORMED_FILE), so one pass over the files finds both the entries and the malformed files.
    """
    paths = selector.paths()
    race = _Element.covering(selector).child("RACE")
    chart_columns = [f"`{name}`" for name in paths.chart]
    return (
        parse_charts(files_df.filter(IS_CHART_FILE), selector)
        .selectExpr(
            "file_path",
            "malformed",
            *chart_columns,
            "posexplode_outer(races) AS (race_seq, _race)",
        )
        .selectExpr(
            "* EXCEPT (_race)",
            *race.select("_race", paths.race),
            "_race.ENTRY AS _entries",
        )
        .selectExpr(
            "* EXCEPT (_entries)", "posexplode_outer(_entries) AS (entry_seq, _entry)"
        )
        .filter("malformed OR entry_seq IS NOT NULL")
        .selectExpr(
            "file_path",
            "bigint(race_seq) AS race_seq",
            "bigint(entry_seq) AS entry_seq",
            *chart_columns,
            *(f"`{name}`" for name in paths.race),
            *race.child("ENTRY").select("_entry", paths.entry),
        )
    )


def _normalize_xml(document: Column, root: "_Element") -> Column:
    """Normalize a document so that `from_xml` reads it as a conforming parser would; empty if it is malformed.

    `from_xml` ignores name case, content after the root and declared entities, and treats markup nested in a
    text element as text. A single regex scan identifies typical charts, which have none of these. Only the
    rest are sent from the JVM to a Python UDF, which parses them strictly and serializes just the selected fields.
    """

    def normalize_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [content and root.rewritten(content) for content in documents.to_pylist()],
            pa.string(),
        )

    has_invalid_chars = document.contains(_NON_CHARACTERS[0]) | document.contains(
        _NON_CHARACTERS[1]
    )
    nonstandard_document = when(
        has_invalid_chars | ~document.rlike(_build_normalized_xml_pattern(root)),
        document,
    )
    return coalesce(
        arrow_udf(normalize_batch, StringType())(nonstandard_document), document
    )


def _build_normalized_xml_pattern(root: "_Element") -> str:
    """Build a regex for documents that need no normalization. If any selected name contains lower case, all need it."""
    descendants = list(root.descendants())
    if any(
        name != name.upper()
        for tag, node in [("", root), *descendants]
        for name in (tag, *node.attributes)
    ):
        return r"\A\z"
    text_tags = "|".join(
        sorted({re.escape(tag) for tag, node in descendants if node.has_text})
    )
    leaf = rf"{_NAME_PATTERN}{_ATTRIBUTES_PATTERN}(?:/>|>[^<]*+(?:{_CDATA_PATTERN}[^<]*+)*+</{_NAME_PATTERN}>)"
    tag = rf"<(?:{leaf}|/(?!\1>){_NAME_PATTERN}>|(?!(?:{text_tags})[\s>]){_NAME_PATTERN}{_ATTRIBUTES_PATTERN}>)|{_COMMENT_PATTERN}"
    opening = rf"\A\uFEFF?+(?:{_DECLARATION_PATTERN})?+(?:\s++|{_COMMENT_PATTERN})*+<(\w++){_ATTRIBUTES_PATTERN}>"
    return rf"(?s){opening}[^<]*+(?:(?:{tag})[^<]*+)*+</\1>[ \t\r\n]*+\z"


@dataclass
class _Element:
    """A schema node holding the children, attributes and text that a selector needs from one element type."""

    children: dict[str, "_Element"] = field(default_factory=dict)
    attributes: set[str] = field(default_factory=set)
    has_text: bool = False

    @classmethod
    def covering(cls, selector: Selector) -> "_Element":
        root = cls()
        race = root.child("RACE")
        for node, paths in zip(
            (root, race, race.child("ENTRY")), selector.paths(), strict=True
        ):
            for path in paths.values():
                node.add(path)
        return root

    def child(self, tag: str) -> "_Element":
        return self.children.setdefault(tag, _Element())

    def add(self, path: FieldPath) -> None:
        node = self
        for step in path.steps:
            node = node.child(step.tag)
            if step.attribute:
                node.attributes.add(step.attribute)
        if path.attribute:
            node.attributes.add(path.attribute)
        else:
            node.has_text = True

    @property
    def is_plain_text(self) -> bool:
        return not self.children and not self.attributes

    def descendants(self) -> Iterator[tuple[str, "_Element"]]:
        for tag, child in self.children.items():
            yield tag, child
            yield from child.descendants()

    def rewritten(self, document: str) -> str:
        """Return the document pruned to this schema. Internal entities are expanded, external ones rejected."""
        try:
            return self._markup("CHART", ElementTree.fromstring(document))
        except ElementTree.ParseError:
            return ""

    def _markup(self, tag: str, element: ElementTree.Element) -> str:
        attributes = (
            f" {name}={quoteattr(value)}"
            for name, value in element.items()
            if name in self.attributes
        )
        text = escape(element.text or "", {"\r": "&#13;"}) if self.has_text else ""
        children = (
            self.children[child.tag]._markup(child.tag, child)
            for child in element
            if child.tag in self.children
        )
        return f"<{tag}{''.join(attributes)}>{text}{''.join(children)}</{tag}>"

    def data_type(self) -> DataType:
        if self.is_plain_text:
            return StringType()
        fields = [
            StructField(f"@{name}", StringType()) for name in sorted(self.attributes)
        ]
        fields += [
            StructField(tag, ArrayType(child.data_type()))
            for tag, child in self.children.items()
        ]
        if self.has_text:
            fields.append(StructField(_VALUE_TAG, ArrayType(StringType())))
        return StructType(fields)

    def select(self, column: str, paths: Mapping[str, FieldPath]) -> list[str]:
        """Build SQL expressions for each path's first match in `column`, in document order; null if absent or empty."""
        return [
            f"nullif({self._first_match(column, path)}, '') AS `{name}`"
            for name, path in paths.items()
        ]

    def _first_match(self, column: str, path: FieldPath) -> str:
        if not path.steps:
            return f"{column}.`@{path.attribute}`"
        node, matches = self, None
        for step in path.steps:
            node = node.child(step.tag)
            matches = (
                f"flatten(array_compact({matches}.`{step.tag}`))"
                if matches
                else f"{column}.`{step.tag}`"
            )
            if step.attribute:
                matches = f"filter({matches}, child -> child.`@{step.attribute}` = {quoted(step.value)})"
        if path.attribute:
            return f"get(array_compact({matches}.`@{path.attribute}`), 0)"
        return (
            f"get({matches}, 0)"
            if node.is_plain_text
            else f"get(get({matches}, 0).`{_VALUE_TAG}`, 0)"
        )
