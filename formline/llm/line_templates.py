"""Boilerplate line removal using a fixed-depth log template tree, based on Drain (He et al., 2017).

Tokens that contain a digit are masked as variables first. Each line is then assigned to a leaf by its token
count and leading tokens. Within a leaf, tokens that are infrequent at their position also become variables,
which yields the line's template. Lines whose template occurs in enough documents are removed.

Drain processes lines sequentially. This implementation learns templates from aggregated counts, so the result
is independent of line order, and a leaf of any size is distributed across all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    flatten,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from formline.functions.expressions import with_expressions, aliased_columns, quoted
from formline.llm.documents import (
    DOCUMENT_KEY,
    attach,
    select_keyed_texts,
    text_or_empty,
)
from formline.llm.steps import materialize_to_scratch, workspace
from formline.operators.joins import lookup_join, prefilter_by_keys
from formline.operators.skew import find_hot_keys

WILDCARD_TOKEN = "<*>"

_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_TOKEN_WITH_DIGIT_PATTERN = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_TOKEN_COUNT = "octet_length(masked) - octet_length(replace(masked, ' ')) + 1"

# A line is keyed by two independent hashes: one of its leaf and one of its masked tokens (its shape).
_SHAPE_KEY = ("leaf", "shape")
_TEMPLATE_KEY = ("leaf", "template")


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Configuration for template learning.

    Attributes:
        leading_tokens: Number of leading tokens that, together with the token count, determine a line's leaf.
        min_documents: Minimum number of documents a template must occur in. A token is constant if at least
            this many lines in its leaf have it at the same position.
        min_similarity: Minimum fraction of a line's tokens that must be constant to generalize the others.
        min_constants: Minimum number of constant tokens. A line below either minimum is its own template.
    """

    leading_tokens: int = 2
    min_documents: int = 5
    min_similarity: float = 0.6
    min_constants: int = 4


def remove_template_lines(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove all occurrences of lines whose template recurs across documents.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines are preserved. Null or empty text
    has no lines and is returned as an empty string. Repeats within one document do not count as recurrence, and
    duplicate rows count as one document. Copies with different ids count separately, so deduplicate first or
    large groups of duplicates will lose all their lines.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        tree: Template learning configuration.

    Returns:
        The input rows with the cleaned `text`, `n_lines` (the original line count), `n_removed`, and
        `removed_lines` (zero-based line numbers).
    """
    with workspace(docs.sparkSession, "template-lines") as persist_result:
        lines_by_document = _find_recurring_lines(docs, tree).groupBy(*DOCUMENT_KEY)
        removals = persist_result(
            lines_by_document.agg(
                *aliased_columns(numbers="array_sort(collect_set(number))")
            )
        )
    return attach(
        docs,
        removals,
        lambda removal: _remove_lines(
            coalesce(removal["numbers"], array().cast("array<int>"))
        ),
    )


def _find_recurring_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the `DOCUMENT_KEY` and `number` of each line whose template occurs in enough documents."""
    parsed = materialize_to_scratch(
        _parse_lines(select_keyed_texts(docs), tree), "lines"
    )
    frequent_leaves = (
        parsed.groupBy("leaf")
        .count()
        .filter(f"count >= {tree.min_documents}")
        .select("leaf")
    )
    frequent_leaves = materialize_to_scratch(frequent_leaves, "leaves")
    hot_keys = find_hot_keys(parsed, ["leaf"])
    lines = prefilter_by_keys(parsed, ["leaf"], frequent_leaves)
    lines = materialize_to_scratch(
        lookup_join(
            lines,
            frequent_leaves,
            ["leaf"],
            "semi",
            spread_by=[*DOCUMENT_KEY, "number"],
            hot=hot_keys,
        ),
        "lines",
    )

    lines = lookup_join(
        lines.drop("masked"),
        _learn_templates(lines, tree),
        _SHAPE_KEY,
        spread_by=[*DOCUMENT_KEY, "number"],
    )
    lines = materialize_to_scratch(
        with_expressions(lines, template="coalesce(template, shape)"), "templated-lines"
    )
    document_counts = (
        lines.select(*_TEMPLATE_KEY, *DOCUMENT_KEY)
        .distinct()
        .groupBy(*_TEMPLATE_KEY)
        .count()
    )
    recurring_templates = materialize_to_scratch(
        document_counts.filter(f"count >= {tree.min_documents}"), "recurring-templates"
    )
    return lookup_join(
        lines,
        recurring_templates,
        _TEMPLATE_KEY,
        "semi",
        spread_by=[*DOCUMENT_KEY, "number"],
    )


def _parse_lines(texts: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return one row per non-blank line, with its whitespace-normalized `masked` text, `leaf` and `shape`."""
    normalize_expr = (
        f"trim(regexp_replace(line, {quoted(_IRREGULAR_WHITESPACE_PATTERN)}, ' '))"
    )
    mask_expr = f"if(line RLIKE '[0-9]', regexp_replace(line, {quoted(_TOKEN_WITH_DIGIT_PATTERN)}, '{WILDCARD_TOKEN}'), line)"
    masked_lines_expr = f"transform(transform(split(text, '\\n'), line -> {normalize_expr}), line -> {mask_expr})"
    lines = texts.selectExpr(
        *DOCUMENT_KEY, f"posexplode({masked_lines_expr}) AS (number, masked)"
    ).filter("masked != ''")
    leaf_expr = (
        f"xxhash64({_TOKEN_COUNT}, substring_index(masked, ' ', {tree.leading_tokens}))"
    )
    return with_expressions(lines, leaf=leaf_expr, shape="xxhash64(masked)")


def _learn_templates(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the `template` hash of each shape that shares its leaf with another and has enough constant tokens."""
    shapes = materialize_to_scratch(
        lines.groupBy(*_SHAPE_KEY, "masked").agg(*aliased_columns(lines="count(*)")),
        "shapes",
    )
    multi_shape_leaves = (
        shapes.groupBy("leaf").count().filter("count > 1").select("leaf")
    )
    shapes = materialize_to_scratch(
        lookup_join(shapes, multi_shape_leaves, ["leaf"], "semi", spread_by=["shape"]),
        "shapes",
    )
    fields = shapes.selectExpr(
        *_SHAPE_KEY,
        "lines",
        f"{_TOKEN_COUNT} AS tokens",
        "split(masked, ' ') AS masked",
    )
    fields = fields.selectExpr(
        "* EXCEPT (masked)", "posexplode(masked) AS (position, token)"
    )
    fields = with_expressions(
        fields,
        field="xxhash64(leaf, position, token)",
        literal=f"token != '{WILDCARD_TOKEN}'",
    )

    constants = (
        fields.groupBy("field")
        .agg(*aliased_columns(lines="sum(lines)"))
        .filter(f"lines >= {tree.min_documents}")
    )
    constants = materialize_to_scratch(constants.select("field"), "constant-fields")
    hot_keys = find_hot_keys(fields, ["field"])
    constant_fields = lookup_join(
        prefilter_by_keys(fields, ["field"], constants),
        constants,
        ["field"],
        "semi",
        spread_by=_SHAPE_KEY,
        hot=hot_keys,
    )
    # A template is defined by its constant fields, so XORing their hashes identifies it without rebuilding the line.
    shape_stats = constant_fields.groupBy(*_SHAPE_KEY, "tokens").agg(
        *aliased_columns(template="bit_xor(if(literal, field, 0))", held="count(*)")
    )
    has_enough_constants = (
        f"held >= greatest({tree.min_constants}, {tree.min_similarity} * tokens)"
    )
    return materialize_to_scratch(
        shape_stats.filter(has_enough_constants).select(*_SHAPE_KEY, "template"),
        "templates",
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Build a struct of the cleaned text and removal statistics from the sorted line numbers to remove."""

    def build_result(lines: Column) -> Column:
        starts = array_prepend(line_numbers, -1)
        ends = array_append(line_numbers, size(lines))
        remaining_lines = flatten(
            zip_with(
                starts,
                ends,
                lambda start, end: F.slice(lines, start + 2, end - start - 1),
            )
        )
        return struct(
            array_join(remaining_lines, "\n").alias("text"),
            when(text_or_empty() == "", 0)
            .otherwise(size(lines))
            .cast("bigint")
            .alias("n_lines"),
            size(line_numbers).cast("bigint").alias("n_removed"),
            line_numbers.alias("removed_lines"),
        )

    return transform(array(split(text_or_empty(), "\n")), build_result)[0]
