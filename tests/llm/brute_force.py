"""Unoptimized pure-Python reference implementations of the operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_SEED_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def get_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def get_shingles(text: str | None, shingle_words: int) -> set[tuple]:
    words = words_of(ascii_lower(text))
    return set(get_ngrams(words, min(shingle_words, len(words)))) if words else set()


def find_similar_pairs(
    texts: list, shingle_words: int, threshold: Fraction
) -> list[tuple[int, int]]:
    shingle_sets = [get_shingles(text, shingle_words) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and Fraction(len(a & b), len(a | b)) >= threshold
    ]


def find_connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def deduplicate_word_spans(texts: list, window: int) -> list[list[str]]:
    tokenized_texts = [words_of(text) for text in texts]
    ngram_counts = Counter(
        ngram for words in tokenized_texts for ngram in get_ngrams(words, window)
    )
    deduplicated = []
    for words in tokenized_texts:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words, window))
            if ngram_counts[ngram] > 1
        ]
        duplicate_positions = {
            position for start in starts for position in range(start, start + window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def maximal_matches(
    text: str | None, items: dict[str, str], window: int
) -> list[tuple]:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    words, matches = tokenize(text), []
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in items.items()
    ):
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                match_flags = [
                    a == b for a, b in zip(words[start:], item_words[item_start:])
                ]
                length = [*match_flags, False].index(False)
                extends_left = (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                )
                if length >= min(window, len(item_words)) and not extends_left:
                    matches.append((start, length, item_id, item_start))
    return sorted(matches)


def find_seed_spans(text: str | None) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[0::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in _SEED_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def strip_template_lines(texts: list, config) -> list[str]:
    def mask_numeric_tokens(line: str) -> list[str]:
        return [
            "<*>" if re.search("[0-9]", token) else token for token in words_of(line)
        ]

    def get_fields(line: str) -> list[tuple]:
        tokens = mask_numeric_tokens(line)
        return [
            (len(tokens), *tokens[: config.leading_tokens], *field)
            for field in enumerate(tokens)
        ]

    def get_template(line: str) -> tuple:
        constant_flags = [
            support[field] >= config.min_documents for field in get_fields(line)
        ]
        if sum(constant_flags) < max(
            config.min_constants, config.min_similarity * len(constant_flags)
        ):
            return tuple(mask_numeric_tokens(line))
        return tuple(
            token if is_constant else "<*>"
            for token, is_constant in zip(mask_numeric_tokens(line), constant_flags)
        )

    doc_lines = [(text or "").split("\n") for text in texts]
    support = Counter(
        field for lines in doc_lines for line in lines for field in get_fields(line)
    )
    docs_by_template = defaultdict(set)
    for doc_index, lines in enumerate(doc_lines):
        for line in filter(words_of, lines):
            docs_by_template[get_template(line)].add(doc_index)
    return [
        "\n".join(
            line
            for line in lines
            if len(docs_by_template[get_template(line)]) < config.min_documents
        )
        for lines in doc_lines
    ]
