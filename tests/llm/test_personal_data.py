"""Test PII detection with seed regexes and learned patterns. All addresses and numbers are synthetic."""

import random

from formline.llm.personal_data import find_personal_data, redact
from tests.llm import brute_force
from tests.llm.support import make_documents, collect_in_order

EDGE_CASE_TEXTS = [
    "a@b.c+d@e.f and x@y, q.r@s-t.u.",
    "1.2.3.4.5 256.1.1.1 0001.02.3.255 99999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112; 4111  1111 1111 1111; 000000000000",
    "😀é +1 (555) 010-0100 +12 34 +100000000008",
    "10.0.0.1@example.org",
    "7" * 20_000 + " " + "1 " * 20_000 + "z@" + "b." * 20_000 + "org",
]


def collect_detected_spans(marked, learned: bool) -> list[list[tuple]]:
    return [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in spans
            if span["learned"] == learned
        ]
        for text, spans in collect_in_order(marked, "text", "spans")
    ]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [
        "1",
        "25",
        "300",
        "4111",
        "0000",
        ".",
        ".",
        " ",
        "-",
        "+",
        "@",
        "a",
        "x.y",
        "(",
        ")",
        "ü",
        "1.2.",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=80)) for _ in range(300)
    ]
    spans = collect_in_order(find_personal_data(make_documents(spark, texts)), "spans")
    seeds = [
        [
            (span["kind"], span["start"], span["end"])
            for span in doc_spans
            if not span["learned"]
        ]
        for doc_spans in spans
    ]
    assert seeds == [brute_force.find_seed_spans(text) for text in texts]
    assert {span[0] for doc_spans in seeds for span in doc_spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_learned_patterns_find_new_identifiers_over_two_rounds_and_ignore_common_words(
    spark,
):
    local_numbers = [f"555-01{i:02}" for i in range(6)]
    texts = [
        "Her pager is 77-4410-B now.",
        "No context: 77-4410-B",
        "We read the A4-PAPER9 leaflet.",
        *(f"Please ring me on {number} today." for number in local_numbers),
        *(f"His pager is {number} now." for number in local_numbers),
        *(f"Please ring me on +1 202 555 01{i:02} today." for i in range(20)),
        *(
            f"Ask the u{i}@example.org desk. " + "The cat saw the dog. " * 10
            for i in range(20)
        ),
    ]
    learned = collect_detected_spans(
        find_personal_data(make_documents(spark, texts)), learned=True
    )
    assert learned[:3] == [[("phone", "77-4410-B")], [("phone", "77-4410-B")], []]
    assert learned[3:15] == [[("phone", number)] for number in local_numbers * 2]
    assert not any(learned[15:])


def test_learning_new_pii_type_requires_multiple_distinct_seeds(spark):
    texts = [f"Passport number X{i}1234" for i in range(5)]
    texts += ["Locker code L-5555"] * 9 + ["Locker code L-7777"]
    seeds = [("passport", f"X{i}1234") for i in range(4)] + [("locker", "L-5555")]
    marked = find_personal_data(
        make_documents(spark, texts),
        spark.createDataFrame(seeds, "kind string, value string"),
    )
    learned = collect_detected_spans(marked, learned=True)
    assert (learned[4], learned[5], learned[-1]) == (
        [("passport", "X41234")],
        [("locker", "L-5555")],
        [],
    )


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    texts = [
        "é a@b.org, then 10.0.0.1@example.org!",
        "é a@b.org, then 10.0.0.1@example.org!",
        None,
        "plain",
    ]
    redacted = redact(
        find_personal_data(make_documents(spark, texts, ids=[1, 1, 2, 3]))
    )
    assert collect_in_order(redacted, "text") == ["é [email], then [email]!"] * 2 + [
        "",
        "plain",
    ]
