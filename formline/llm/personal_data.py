"""Detect personal data (PII) by bootstrapping context patterns, using only DataFrame operations.

Valid email addresses, IP addresses, card numbers and phone numbers serve as seeds, and the words immediately
before and after them define context patterns. Confidence is propagated over a bipartite graph of patterns
and values, as in Snowball (Agichtein and Gravano, 2000): each pattern is scored by its known values, and
high-confidence patterns label their remaining values, which can then support new patterns. Every occurrence
of a learned value is annotated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    expr,
    format_string,
    greatest,
    inline,
    length,
    lit,
    struct,
    substr,
    when,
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

# One regex per seed kind. The possessive quantifiers and lookbehinds do not affect the matches, but prevent
# recursion and quadratic backtracking in Java's regex engine on very long character runs.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Candidate identifiers: obfuscated email addresses, digit groups, or tokens containing a digit, `_` or `@`.
_CANDIDATE_REGEX = (
    r"(?<![\pL\d._@-])(?:[\pL\d._-]++ ?[\[(]at[\])] ?[\pL\d-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\pL\d-]++)++"
    r"|[+(]?\d(?:[ ().-]{0,2}+\d){6,40}+(?![\pL\d_@])"
    r"|(?=[\pL.-]*+[\d_@])@?[\pL\d]++(?:[._@/-][\pL\d]++)*+)"
)
_CANDIDATE_KIND = "candidate"

# Cheap prefilters: a text that fails one cannot match the corresponding full regex.
_PREFILTER_REGEXES = {
    "email": "@",
    "ip": r"\d\.\d",
    "card": r"\d",
    "phone": r"\+\d",
    _CANDIDATE_KIND: r"[\d_@]|[\[(]at[\])]",
}

_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + term % 10 + int(term div 10))"""
_IS_VALID = f"""CASE kind
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> double(part) <= 255)
    WHEN 'card' THEN if(length(digits) BETWEEN 12 AND 19, {_LUHN_SUM} % 10 = 0, false)
    WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
    WHEN '{_CANDIDATE_KIND}' THEN length(value) >= 5
    ELSE true END"""

_NON_LETTER_REGEX = r"\PL+"
_CONTEXT_CHARS = 80
_PATTERN_KEY = ("side", "phrase")
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, confidence: double, learned: boolean>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings and thresholds for accepting a pattern.

    Attributes:
        rounds: Maximum number of propagation rounds. Each round adds semantic drift.
        min_support: Minimum number of distinct known values a pattern must match.
        min_selectivity: Minimum fraction of a phrase's corpus occurrences that are adjacent to an identifier.
        min_confidence: Minimum pattern confidence.
        unknown_weight: Penalty for each unknown value a pattern matches, relative to a weight of 1 per seed.
    """

    rounds: int = 3
    min_support: int = 3
    min_selectivity: float = 0.2
    min_confidence: float = 0.6
    unknown_weight: float = 0.25


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rules: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Annotate each document with the spans of its seed and learned identifiers.

    Seeds of each kind are the leftmost non-overlapping regex matches. IP addresses with an octet over 255, card
    numbers that fail the Luhn check or do not have 12 to 19 digits, and phone numbers that do not have 9 to 15
    digits are excluded. Seeds of different kinds may overlap, but a learned span never overlaps a seed. Null and
    empty texts have no spans. Duplicate rows get the same spans, and pattern support counts only distinct values.

    Args:
        docs: Rows with `doc_id` and `text`.
        seeds: Additional known identifiers, with `kind` and `value` columns.
        rules: Bootstrapping settings and thresholds for accepting a pattern.

    Returns:
        The input rows with a `spans` array, sorted by start and then by kind in `SEED_REGEXES` order. Each span
        has a `kind`, a `start` and exclusive `end` as zero-based code point offsets, a `confidence`, and a
        `learned` flag that is false for seed regex matches.
    """
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession, "personal-data") as persist_result:
        mentions = materialize_to_scratch(_extract_mentions(texts), "mentions")
        seed_mentions, candidates = (
            mentions.filter(f"kind {op} '{_CANDIDATE_KIND}'") for op in ("!=", "=")
        )
        seed_values = seed_mentions.select("kind", "value")
        if seeds is not None:
            seed_values = seed_values.union(seeds.select("kind", "value").dropna())
        labels = _propagate_labels(
            _build_pattern_graph(mentions, texts, rules), seed_values, rules
        )

        learned = lookup_join(
            candidates.drop("kind"),
            labels,
            ["value"],
            "inner",
            spread_by=[*DOCUMENT_KEY, "start"],
        )
        spans = with_expressions(
            seed_mentions, confidence="1D", learned="false"
        ).unionByName(with_expressions(learned, learned="true"))
        rank = f"array_position(array({', '.join(map(quoted, SEED_REGEXES))}), kind)"
        sortable_span = f"struct(start, {rank} AS rank, struct(kind, start, end, confidence, learned) AS span)"
        doc_spans = persist_result(
            spans.groupBy(*DOCUMENT_KEY).agg(
                *aliased_columns(
                    spans=f"sort_array(collect_list({sortable_span})).span"
                )
            )
        )
    empty_spans = array().cast(_SPANS_TYPE)
    return attach(
        docs,
        doc_spans,
        lambda result: struct(coalesce(result["spans"], empty_spans).alias("spans")),
    )


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace the `spans` in each `text` with placeholders such as `[email]`, merging overlapping spans."""
    initial_state = struct(lit("").alias("done"), lit(0).cast("bigint").alias("read"))

    def redact_span(state: Column, span: Column) -> Column:
        preceding_text = text_or_empty().substr(
            state["read"] + 1, span["start"] - state["read"]
        )
        chunk = when(
            span["start"] >= state["read"],
            format_string("%s[%s]", preceding_text, span["kind"]),
        ).otherwise("")
        offset = greatest(state["read"], span["end"])
        return struct(concat(state["done"], chunk).alias("done"), offset.alias("read"))

    def append_remaining_text(state: Column) -> Column:
        return concat(state["done"], substr(text_or_empty(), state["read"] + 1))

    return annotated_docs.withColumn(
        "text", aggregate("spans", initial_state, redact_span, append_remaining_text)
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract all seeds and the candidates that do not overlap them, with their offsets and context patterns."""
    regexes = {**SEED_REGEXES, _CANDIDATE_KIND: _CANDIDATE_REGEX}
    match_exprs = ", ".join(
        _regex_matches_expr(kind, regex) for kind, regex in regexes.items()
    )
    prefiltered = texts.filter(col("text").rlike(_PREFILTER_REGEXES[_CANDIDATE_KIND]))
    matches = prefiltered.selectExpr(*DOCUMENT_KEY, f"inline(concat({match_exprs}))")
    matches = (
        matches.groupBy(*matches.columns)
        .agg(*aliased_columns(copies="count(*)"))
        .repartition(*DOCUMENT_KEY)
    )

    cumulative_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    matches = matches.withColumn(
        "end", F.sum(col("gap") + length("value")).over(cumulative_window)
    )
    matches = with_expressions(
        matches,
        start="end - length(value)",
        digits="regexp_replace(value, '[^0-9]', '')",
    ).filter(_IS_VALID)

    is_seed = col("kind") != _CANDIDATE_KIND
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    seed_bounds = {
        "seed_before": F.max(when(is_seed, col("end"))).over(
            doc_window.orderBy("start")
        ),
        "seed_after": F.min(when(is_seed, col("start"))).over(
            doc_window.orderBy(desc("start"))
        ),
    }
    no_seed_overlap = expr(
        "coalesce(seed_before <= start, true) AND coalesce(seed_after >= end, true)"
    )
    mentions = matches.withColumns(seed_bounds).filter(is_seed | no_seed_overlap)
    with_context = with_expressions(
        mentions,
        before=f"reverse({_tokenize_expr('before')})",
        after=_tokenize_expr("after"),
    )
    patterns = """filter(array(
        struct('before' AS side, get(before, 0) AS phrase),
        struct('before' AS side, get(before, 1) || ' ' || get(before, 0) AS phrase),
        struct('after' AS side, get(after, 0) || ' ' || get(after, 1) AS phrase)), own -> own.phrase IS NOT NULL)"""
    return with_context.selectExpr(
        *DOCUMENT_KEY,
        "kind",
        "value",
        "start",
        "end",
        "copies",
        f"{patterns} AS patterns",
    )


def _regex_matches_expr(kind: str, regex: str) -> str:
    """Build SQL for all matches of a regex. The gaps between matches provide context and cumulative offsets."""
    parts = f"struct(regexp_extract_all(text, {quoted(regex)}, 0) AS values, split(text, {quoted(regex)}) AS gaps)"
    return f"""flatten(transform(
        if(text RLIKE {quoted(_PREFILTER_REGEXES[kind])}, array({parts}), array()),
        parts -> transform(parts.values, (value, number) -> named_struct(
            'kind', '{kind}', 'number', number, 'value', value, 'gap', length(parts.gaps[number]),
            'before', right(parts.gaps[number], {_CONTEXT_CHARS}),
            'after', left(parts.gaps[number + 1], {_CONTEXT_CHARS})))))"""


def _tokenize_expr(text_expr: str) -> str:
    return f"array_remove(split(lower({text_expr}), {quoted(_NON_LETTER_REGEX)}), '')"


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Return distinct (pattern, `value`) edges for patterns that meet the support and selectivity thresholds.

    The selectivity filter drops common words, which precede many identifiers but occur far more often elsewhere.
    """
    by_pattern_value = mentions.selectExpr(
        "inline(patterns)", "value", "copies"
    ).groupBy(*_PATTERN_KEY, "value")
    edges = materialize_to_scratch(
        by_pattern_value.agg(*aliased_columns(mentions="sum(copies)")), "pattern-values"
    )
    patterns = edges.groupBy(*_PATTERN_KEY).agg(
        *aliased_columns(values="count(*)", mentions="sum(mentions)")
    )
    patterns = materialize_to_scratch(
        patterns.filter(f"values >= {rules.min_support}"), "patterns"
    )

    words = texts.selectExpr(f"{_tokenize_expr('text')} AS word")
    bigrams = words.select(
        inline(arrays_zip("word", expr("slice(word, 2, size(word))").alias("next")))
    )
    phrases = bigrams.selectExpr("explode(array(word, word || ' ' || next)) AS phrase")
    phrase_counts = (
        prefilter_by_keys(phrases, ["phrase"], patterns.select("phrase"))
        .groupBy("phrase")
        .count()
    )
    selective_patterns = patterns.join(phrase_counts, "phrase").filter(
        f"mentions >= {rules.min_selectivity} * count"
    )
    return materialize_to_scratch(
        lookup_join(
            edges, selective_patterns, _PATTERN_KEY, "semi", spread_by=["value"]
        ),
        "pattern-graph",
    )


def _propagate_labels(
    graph: DataFrame, seeds: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Return the `kind` and `confidence` of each seed and each `value` labelled by a high-confidence pattern."""
    labels = materialize_to_scratch(
        seeds.groupBy("value").agg(
            *aliased_columns(kind="min(kind)", confidence="max(1D)")
        ),
        "beliefs",
    )
    for _ in range(rules.rounds):
        labelled_edges = materialize_to_scratch(
            lookup_join(graph, labels, ["value"], spread_by=_PATTERN_KEY),
            "judged-values",
        )
        unlabelled = labelled_edges.filter("kind IS NULL").select(
            *_PATTERN_KEY, "value"
        )
        candidates = lookup_join(
            unlabelled,
            _select_confident_patterns(labelled_edges, rules),
            _PATTERN_KEY,
            "inner",
            spread_by=["value"],
        )
        best_labels = candidates.groupBy("value").agg(
            *aliased_columns(best="max(struct(confidence, kind))")
        )
        new_labels = materialize_to_scratch(
            best_labels.select("value", "best.kind", "best.confidence"), "beliefs"
        )
        if new_labels.isEmpty():
            break
        labels = labels.union(new_labels)
    return labels


def _select_confident_patterns(
    labelled_edges: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Return patterns with enough support and confidence, each with its `confidence` and top-scoring `kind`."""
    by_kind = labelled_edges.groupBy(*_PATTERN_KEY, "kind").agg(
        *aliased_columns(values="count(*)", belief="sum(confidence)")
    )
    penalty = f"{rules.unknown_weight}D * (sum(values) - sum(belief)) + 1"
    scored = by_kind.groupBy(*_PATTERN_KEY).agg(
        *aliased_columns(
            support="sum(if(kind IS NULL, 0, values))",
            confidence=f"round(sum(belief) / (sum(belief) + {penalty}), 6)",
            kind="max(struct(belief, kind)).kind",
        )
    )
    return scored.filter(
        f"support >= {rules.min_support} AND confidence >= {rules.min_confidence}"
    )
