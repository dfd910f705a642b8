"""Test line deduplication against a brute-force all-pairs comparison."""

import random
import re
import time

import pytest
from pyspark.sql.functions import levenshtein, lit

from forumlake.llm.edits import within_edit_distance
from forumlake.llm.line_dedup import dedup_lines
from forumlake.sources.scratch import ScratchSpace
from tests.llm.corpora import (
    documents,
    brute_force_components,
    documents_from_texts,
    table,
    words,
)


def normalise_line(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def edit_distance(left, right):
    """Return the Levenshtein distance using Myers' bit-parallel algorithm."""
    match_masks = {
        char: sum(1 << i for i, left_char in enumerate(left) if left_char == char)
        for char in set(right)
    }
    vert_pos = -1
    vert_neg = 0
    distance = len(left)
    last_bit = 1 << len(left) - 1
    for char in right:
        matches = match_masks[char] | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos) ^ vert_pos | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        horiz_pos = horiz_pos << 1 | 1
        vert_pos = horiz_neg << 1 | ~(diag_zero | horiz_pos)
        vert_neg = horiz_pos & diag_zero
    return distance


def brute_force_line_dedup(texts):
    first_positions = {}
    for doc_id, text in enumerate(texts):
        for line_number, line in enumerate(text.split("\n")):
            first_positions.setdefault(normalise_line(line), (doc_id, line_number))
    lines = {position: line for line, position in first_positions.items() if line}

    def is_near_duplicate(a, b):
        min_len, max_len = sorted((len(lines[a]), len(lines[b])))
        # The length difference is a lower bound on the edit distance.
        return (
            5 * (max_len - min_len) <= max_len
            and 5 * edit_distance(lines[a], lines[b]) <= max_len
        )

    retained = set(brute_force_components(list(lines), is_near_duplicate).values())
    assert len(retained) < 0.8 * len(lines)
    return [
        "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) in retained or not normalise_line(line)
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "bucket_size", [2048, 24], ids=["whole buckets", "split buckets"]
)
def test_deduplicated_lines_match_brute_force(spark, bucket_size):
    rng, lines = random.Random(bucket_size), ["", " -- ", "Short", "short!"] * 5
    for length, n_variants in ((12, 20), (40, 40), (90, 120), (150, 40)):
        variants = [words(rng, length)]
        for _ in range(n_variants):
            variant, position = list(rng.choice(variants[:5])), rng.randrange(
                length - 2
            )
            variant[position : position + rng.randint(0, 2)] = words(
                rng, rng.randint(0, 2)
            )
            # Reordering the words preserves the fingerprint but gives a large edit distance.
            variants.append(sorted(variant) if rng.random() < 0.2 else variant)
        lines += [rng.choice([" ", ", "]).join(variant) for variant in variants]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    actual = sorted(
        dedup_lines(
            documents_from_texts(spark, texts), bucket_size=bucket_size
        ).collect()
    )
    assert [row.text for row in actual] == brute_force_line_dedup(texts)


def test_recall_of_typos_and_changed_words(spark):
    # The lines and their corrupted copies are synthetic.
    rng, texts = random.Random(0), []
    for length in (2, 5, 11, 21, 41):
        for _ in range(20):
            line = " ".join(words(rng, length))
            position = rng.randrange(len(line))
            texts += [line, f"{line[:position]}x{line[position + 1 :]}"]
            original, changed_indices = words(rng, length), rng.sample(
                range(length), max(1, length // 7)
            )
            corrupted = [
                words(rng, 1)[0] if i in changed_indices else word
                for i, word in enumerate(original)
            ]
            texts += [" ".join(original), " ".join(corrupted)]
    assert [
        row.text
        for row in sorted(dedup_lines(documents_from_texts(spark, texts)).collect())
    ] == brute_force_line_dedup(texts)


def test_pairs_at_similarity_threshold_match_across_scales_and_tiles(spark):
    rng, texts = random.Random(1), []
    for length in (4, 12, 60, 240, 1000):
        for extra in (0, 1):
            line = "".join(
                rng.choices("abcdefghijklmnopqrstuvwxyzé漢", k=length * 5 // 4 + extra)
            )
            texts.append(f"{line}\n{line[:length]}")
    actual = sorted(
        dedup_lines(documents_from_texts(spark, texts), bucket_size=1).collect()
    )
    assert [row.n_removed for row in actual] == [1, 0] * 5


def test_within_edit_distance_is_exact_at_threshold_boundary(spark):
    # The texts and their corrupted copies are synthetic.
    rng, rows = random.Random(2), []
    for i in range(300):
        alphabet = rng.choice(["ab", "abcdefghij é漢😀"])
        text = "".join(rng.choices(alphabet, k=rng.choice([7, 700])) * 100)[
            : rng.randint(1, 700)
        ]
        corrupted = list(
            text[len(text) // 3 :] + text[: len(text) // 3] if i % 5 == 0 else text
        )
        for _ in range(rng.choice([0, 1, 3, 30])):
            position, (n_deleted, n_inserted) = rng.randint(
                0, len(corrupted)
            ), rng.choices([0, 1, 1, 2, 60], k=2)
            corrupted[position : position + n_deleted] = rng.choices(
                alphabet, k=n_inserted
            )
        distance = edit_distance(text, corrupted)
        rows += [
            (text, "".join(corrupted), limit, limit == distance)
            for limit in (max(0, distance - 1), distance)
        ]
    pairs = table(
        spark, rows, "text string, other string, allowed int, expected boolean"
    )
    results = pairs.select(
        within_edit_distance(pairs.text, pairs.other, pairs.allowed), "expected"
    ).collect()
    assert [row[0] for row in results] == [row.expected for row in results]


def test_long_lines_with_scattered_typos_do_not_take_quadratic_time(spark):
    # The line and its corrupted copy are synthetic. A full comparison would take 10^11 steps.
    original = [f"w{i}" for i in range(70_000)]
    corrupted = [word if i % 20 else f"{word}x" for i, word in enumerate(original)][1:]
    start_time = time.monotonic()
    actual = sorted(
        dedup_lines(
            documents_from_texts(spark, map(" ".join, (original, corrupted)))
        ).collect()
    )
    assert [row.n_removed for row in actual] == [0, 1]
    assert time.monotonic() - start_time < 120


def make_repetitive_line_pair(rng, runs, repeats):
    """Return a synthetic line of repeated-word runs and a copy with every tenth run replaced."""
    original = [f"w{rng.randrange(10)}rd " for _ in range(runs)]
    corrupted = ["else " if i % 10 == 7 else word for i, word in enumerate(original)]
    return ["".join(word * repeats for word in line) for line in (original, corrupted)]


def run_edit_distance_checks(spark, rows):
    pairs = table(
        spark, rows, "text string, other string, allowed int, expected boolean"
    )
    return pairs.select(
        within_edit_distance(pairs.text, pairs.other, pairs.allowed).alias("found"),
        "expected",
    ).collect()


def test_long_repetitive_lines_do_not_take_quadratic_time(spark):
    line, corrupted = make_repetitive_line_pair(random.Random(3), runs=200, repeats=300)
    start_time = time.monotonic()
    assert run_edit_distance_checks(
        spark, [(line, corrupted, len(line) // 5, True)]
    ) == [(True, True)]
    assert time.monotonic() - start_time < 60


def test_within_edit_distance_is_exact_for_repeated_words_and_replaced_passages(spark):
    # The texts and their corrupted copies are synthetic.
    rng, rows = random.Random(4), []
    for _ in range(20):
        original, position = words(rng, 250), rng.randrange(200)
        corrupted = [f"{word}é" if rng.random() < 0.03 else word for word in original]
        corrupted[position : position + 50] = words(rng, rng.randint(0, 80))
        for text, other in (
            map(" ".join, (original, corrupted)),
            make_repetitive_line_pair(rng, runs=20, repeats=15),
        ):
            distance = edit_distance(text, other)
            limits = 0, distance // 2, distance - 1, distance, 2 * distance
            rows += [(text, other, limit, limit >= distance) for limit in limits]
    results = run_edit_distance_checks(spark, rows)
    assert [row.found for row in results] == [row.expected for row in results]


def test_within_edit_distance_is_exact_for_unrelated_prefixes_and_suffixes(spark):
    # The texts are synthetic.
    rng, rows = random.Random(5), []
    for _ in range(60):
        passage = " é漢😀 ".join(words(rng, 30))
        affixes = [" ".join(words(rng, rng.choice([0, 2, 10, 40]))) for _ in range(4)]
        text, other = passage.join(affixes[:2]), passage.join(affixes[2:])
        distance = edit_distance(text, other)
        limits = 0, distance // 4, distance // 2, max(0, distance - 1), distance
        rows += [(text, other, limit, limit >= distance) for limit in limits]
    results = run_edit_distance_checks(spark, rows)
    assert [row.found for row in results] == [row.expected for row in results]


def measure_speedup_over_full_comparison(spark, text, other):
    pair = table(spark, [(text, other)], "text string, other string").repartition(1)
    limit = len(text) // 5
    predicates = (
        within_edit_distance(pair.text, pair.other, lit(limit)),
        levenshtein("text", "other", limit) >= 0,
    )
    results, durations = set(), []
    # The first run is a warm-up. The shuffle and `explain` separate the comparison from planning, which is not timed.
    for predicate in (predicates[0], *predicates):
        query = pair.select(predicate.alias("found"))
        query.explain()
        start_time = time.monotonic()
        results.add(query.collect()[0].found)
        durations.append(time.monotonic() - start_time)
    assert len(results) == 1
    return durations[2] / durations[1]


def test_partially_overlapping_lines_avoid_full_comparison(spark):
    # The lines are synthetic.
    rng = random.Random(6)
    passage = words(rng, 2300)
    lines = (" ".join(words(rng, 400) + passage + words(rng, 1300)) for _ in range(2))
    assert measure_speedup_over_full_comparison(spark, *lines) > 2


def test_misaligned_repetitive_lines_avoid_full_comparison(spark):
    # Both lines are synthetic runs of repeated words. Every tenth run has a different length in the copy.
    original = words(random.Random(7), 40)
    corrupted = ["else" if i % 10 == 1 else word for i, word in enumerate(original)]
    lines = (
        "".join(f"{word} " * 100 for word in line) for line in (original, corrupted)
    )
    assert measure_speedup_over_full_comparison(spark, *lines) > 3


def test_bucket_join_uses_shuffled_hash_join(spark, as_if_huge, monkeypatch, capsys):
    original_save = ScratchSpace.save
    monkeypatch.setattr(
        ScratchSpace,
        "save",
        lambda scratch, df: df.explain() or original_save(scratch, df),
    )
    assert (
        dedup_lines(documents_from_texts(spark, ["one line of text\none line of test"]))
        .first()
        .n_removed
        == 1
    )
    assert "ShuffledHashJoin [bucket" in capsys.readouterr().out


def test_concurrent_joins_find_all_duplicate_pairs(spark, monkeypatch):
    # The lines and their corrupted copies are synthetic.
    rng = random.Random(8)
    texts = [" ".join(words(rng, 20)) for _ in range(40)]
    texts += [f"{text[:30]}{'x' * 20}{text[50:]}" for text in texts]
    monkeypatch.setattr("forumlake.llm.line_dedup._ROWS_PER_JOIN", 1000)
    actual = sorted(
        dedup_lines(documents_from_texts(spark, texts), bucket_size=2).collect()
    )
    assert [row.text for row in actual] == brute_force_line_dedup(texts)


def test_separators_normalise_to_single_space(spark):
    lines = [
        f"{sep}a{sep}b{sep}"
        for sep in (" ", "  ", "\t", "\xa0", "😀", ", ", " -", " 😀 ")
    ]
    deduped_df = dedup_lines(
        documents_from_texts(spark, ["\n".join([*lines, "ab"])]), min_similarity=1
    )
    assert deduped_df.first().text == " a b \nab"


def test_handles_edge_case_rows(spark, as_if_huge):
    long_line = " ".join(f"w{i}" for i in range(70_000))
    cases = [
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 1, 0)),
        (
            (3, "Élan, vital\n\n***\nélan  VITAL.\nown"),
            ("Élan, vital\n\n***\nown", 5, 1),
        ),
        (
            (3, "Élan, vital\n\n***\nélan  VITAL.\nown"),
            ("Élan, vital\n\n***\nown", 5, 1),
        ),
        ((3, "other text\nFirst"), ("other text", 2, 1)),
        ((None, "first"), ("first", 1, 0)),
        *(((4 + i, "own"), ("", 1, 1)) for i in range(9)),
        ((20, long_line), (long_line, 1, 0)),
        ((21, long_line.replace("w35000", "new words") + "\n***"), ("***", 2, 1)),
    ]
    actual = dedup_lines(documents(spark, [row for row, _ in cases])).collect()
    expected = [(row[0], *result) for row, result in cases]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents_from_texts(spark, [])).isEmpty()
