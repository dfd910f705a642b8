"""Test automaton-based decontamination against brute-force n-gram matching."""

import random
import re

import pytest

from forumlake.llm.decontamination import drop_contaminated, find_overlaps
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, documents_from_texts, table

BENCHMARK_SCHEMA = "item_id long, text string"


def word_matches(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(text, items, ngram_size):
    matches = word_matches(text)
    words, matched_positions, item_ids = [match[0] for match in matches], set(), set()
    for item_id, item_text in items:
        item_words = [match[0] for match in word_matches(item_text)]
        for ngram in (
            item_words[start : start + ngram_size]
            for start in range(max(1, len(item_words) - ngram_size + 1))
            if item_words
        ):
            for pos in range(len(words)):
                if words[pos : pos + len(ngram)] == ngram:
                    matched_positions |= set(range(pos, pos + len(ngram)))
                    item_ids.add(item_id)
    starts = [
        matches[pos].start()
        for pos in sorted(matched_positions)
        if pos - 1 not in matched_positions
    ]
    ends = [
        matches[pos].end()
        for pos in sorted(matched_positions)
        if pos + 1 not in matched_positions
    ]
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, item_ids - {None})),
        list(zip(starts, ends)),
    )


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 150], ids=["one automaton", "several"]
)
def test_overlaps_match_brute_force(spark, automaton_bytes):
    rng = random.Random(0)

    def generate_text(num_words):
        words = rng.choices(["a", "A", "b", "é😀", "ab"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n_"]) for word in words)

    items = [(i * 4, generate_text(i % 5 + 3)) for i in range(12)]
    items += [
        items[0],
        (8, generate_text(5)),
        (None, "one"),
        (1, None),
        (2, "..."),
        (3, "TWO-words"),
    ]
    texts = [*(generate_text(40) for _ in range(40)), *EDGE_CASE_TEXTS]
    overlaps = find_overlaps(
        documents_from_texts(spark, texts),
        table(spark, items, BENCHMARK_SCHEMA),
        ["text"],
        4,
        automaton_bytes,
    )
    assert sorted(overlaps.collect()) == [
        (doc_id, *brute_force_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark = table(
        spark,
        [("q1", "What is the capital?", "Old Town")],
        "item_id string, q string, a string",
    )
    text = "😀 Ünd: WHAT  is\nthe -- capital, then? Bold town, old townhall; old_town!"
    (overlap,) = find_overlaps(
        documents_from_texts(spark, [text]), benchmark, ["q", "a"]
    ).collect()
    assert [text[start:end] for start, end in overlap.spans] == [
        "WHAT  is\nthe -- capital",
        "old_town",
    ]


def test_drops_only_contaminated_rows_and_scans_long_texts_fully(spark):
    benchmark_text = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, "filler " * 300_000 + benchmark_text),
        (2, benchmark_text[:44]),
        (2, benchmark_text[:44]),
        (None, None),
        (3, benchmark_text[4:].upper()),
    ]
    docs = documents(spark, rows)
    clean_docs = drop_contaminated(
        docs, table(spark, [(0, benchmark_text)], BENCHMARK_SCHEMA)
    )
    assert clean_docs.columns == docs.columns and [
        row.doc_id for row in clean_docs.collect()
    ] == [2, 2, None]


def test_empty_tables(spark):
    assert find_overlaps(
        documents_from_texts(spark, ["a b"]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(0, 2, 0, [], [])]
    assert find_overlaps(
        documents_from_texts(spark, []), table(spark, [(0, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
