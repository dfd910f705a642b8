"""Test PII rules against reference regexes, and context-based identifier discovery. All PII here is synthetic."""

import random
import re

from forumlake.llm.personal_data import find_personal_data
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, documents_from_texts, table


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
]


def find_rule_spans(text):
    spans = [
        (kind, *m.span())
        for kind, regex, is_valid in RULES
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_identifiers(texts, spans_df):
    return {
        texts[n][s.start : s.end]
        for n, spans in spans_df.collect()
        for s in spans
        if s.kind == "identifier"
    }


def test_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"..  --+@()_a0719\né😀/", "255", "256", "0000", "1.2.3"]
    fragments += ["4111 1111 1111 1111", "x@example.org", "+1 (555) "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    expected = [find_rule_spans(text or "") for text in texts]
    actual = sorted(
        find_personal_data(documents_from_texts(spark, texts), passes=0).collect()
    )
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert [[span[:3] for span in row.spans] for row in actual] == expected


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "at 10.0.0.1, " * 20_000,
    ]
    actual = sorted(find_personal_data(documents_from_texts(spark, texts)).collect())
    assert [len(row.spans) for row in actual] == [0, 0, 0, 1, 20_000]
    assert actual[-1].spans[-1].end == len(texts[-1]) - 2


def test_discovered_identifiers_bootstrap_new_patterns(spark, as_if_huge):
    local_numbers = [f"555-01{i:02}" for i in range(20)]
    texts = [f"Please reach me at user{i}@example.org today" for i in range(200)]
    texts += [f"😀 Reach me at {number}." for number in local_numbers]
    texts += [f"Hotline: {number}" for number in (*local_numbers, "555 0199")]
    texts += [f"Opens at 2024-{i:04}, part {i}-998877" for i in range(200)]
    texts += [
        "Reach me at noon, or reach me at 5.",
        "Lucky ten@example.org",
        "Lucky 13-13-13",
    ]
    docs = documents_from_texts(spark, texts)
    assert collect_detected_identifiers(
        texts, find_personal_data(docs, passes=1)
    ) == set(local_numbers)
    assert collect_detected_identifiers(texts, find_personal_data(docs, passes=2)) == {
        *local_numbers,
        "555 0199",
    }


def test_discovery_finds_all_transitively_linked_identifiers(spark):
    identifiers = [f"EMP-{1000 + i}" for i in range(6)]
    texts = []
    # With nine seeds, a label becomes a reliable pattern only after the previous identifier in the chain is trusted.
    for step, label in enumerate(
        ("Badge", "Locker", "Desk", "Permit", "Ticket", "Key")
    ):
        texts += [f"{label} user{i}@example.org" for i in range(9)]
        texts += [
            f"{label} {identifier}"
            for identifier in identifiers[max(0, step - 1) : step + 1]
        ]
    assert collect_detected_identifiers(
        texts, find_personal_data(documents_from_texts(spark, texts))
    ) == set(identifiers)


def test_discovery_continues_when_only_confidence_scores_increase(spark):
    texts = [f"Badge user{i}@example.org" for i in range(28)]
    texts += [f"Badge EMP-{1000 + i}" for i in range(10)]
    texts += [f"Locker EMP-{1000 + i}" for i in range(11)]
    assert "EMP-1010" in collect_detected_identifiers(
        texts, find_personal_data(documents_from_texts(spark, texts))
    )


def test_known_identifiers_are_used_as_seeds(spark):
    texts = [*(f"Badge EMP-{1000 + i}" for i in range(12)), "Model XR-2000"]
    known_ids = table(spark, [(f"EMP-{1000 + i}",) for i in range(10)], "value string")
    assert collect_detected_identifiers(
        texts, find_personal_data(documents_from_texts(spark, texts), known_ids)
    ) == {text[6:] for text in texts[:12]}


def test_handles_duplicate_rows_and_empty_input(spark):
    rows = [(1, "a@b.c"), (1, "a@b.c"), (1, "none"), (None, None)]
    span_counts_df = find_personal_data(documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert sorted(map(tuple, span_counts_df.collect()), key=str) == [
        (1, 0),
        (1, 1),
        (1, 1),
        (None, 0),
    ]
    assert find_personal_data(documents_from_texts(spark, [])).isEmpty()
