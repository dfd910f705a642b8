"""Test text statistics against a pure-Python reference, and robust distances on data with injected outliers."""

import random
import re
import unicodedata
from collections import Counter

import numpy as np

from forumlake.llm.quality_rules import apply_quality_rules, text_statistics
from forumlake.llm.robust_outliers import with_robust_distance
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    prose,
    table,
)


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    categories = list(map(unicodedata.category, "".join(words)))
    return (
        len(words),
        len(categories),
        sum(map(text.count, "#*$%&|<>")),
        categories.count("Lu"),
        sum(category[0] not in "LM" for category in categories),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                for offset in range(3)
                if counts[trigram] > 1
            }
        ),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "a", "B", "é", "#|", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", prose(rng, 100_000)]
    texts += ["".join(rng.choices(fragments, k=length)) for length in range(150)]
    stats_df = text_statistics(documents_from_texts(spark, texts)).drop(
        "doc_id", "lang", "source"
    )
    assert stats_df.collect() == [statistics(text or "") for text in texts]


def test_per_group_distances_are_robust_to_20_percent_outliers(spark):
    rng, rows, expected = np.random.default_rng(0), [], []
    for group, mean, correlation in (
        ("rising", [0, 0], 0.9),
        ("falling", [3, -2], -0.9),
    ):
        covariance = np.array([[1, correlation], [correlation, 1]])
        # Multivariate outliers: each coordinate is typical on its own, and only the combination is anomalous.
        outliers = rng.normal(np.add(mean, [1.8, -2 * correlation]), 0.1, (400, 2))
        points = np.concatenate(
            [rng.multivariate_normal(mean, covariance, 1600), outliers]
        )
        rows += [(group, point) for point in points.tolist()]
        expected += np.sqrt(
            ((points - mean) @ np.linalg.inv(covariance) * (points - mean)).sum(axis=1)
        ).tolist()
    df = table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "id int, group string, point array<double>",
    )
    actual = np.array(
        [
            row.distance
            for row in sorted(with_robust_distance(df, [0.02, 0.02], 0.75, 1).collect())
        ]
    )
    assert np.median(np.abs(actual / expected - 1)) < 0.08
    assert (actual.reshape(2, -1)[:, 1600:] > 5).all() and (
        actual.reshape(2, -1)[:, :1600] < 5
    ).all()


def test_rejects_base_rule_failures_and_per_source_outliers(spark):
    rng = random.Random(0)

    def make_tabular_text():
        return " | ".join(prose(rng, 100).split())

    valid = [(prose(rng, rng.choice([50, 200, 900])), "en", "web") for _ in range(300)]
    valid += [(make_tabular_text(), "en", "tables") for _ in range(40)]
    valid += [valid[0], (prose(rng, 100), None, None), (prose(rng, 100), "de", None)]
    outliers = [
        (make_tabular_text(), "en", "web"),
        (prose(rng, 100).upper(), "en", "web"),
        (make_tabular_text(), None, "lonely"),
    ]
    base_failures = [
        (None,),
        ("",),
        (" ".join(prose(rng, 50).split()[1:]),),
        ("a b c " * 20,),
    ]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate(valid + outliers + base_failures)
    ]
    actual = [
        (row.base_failed, row.kept)
        for row in apply_quality_rules(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        actual
        == [(False, True)] * len(valid) + [(False, False)] * 3 + [(True, False)] * 4
    )


def test_handles_empty_input_and_identical_rows(spark, as_if_huge):
    assert apply_quality_rules(documents_from_texts(spark, [])).isEmpty()
    rows = [(None, prose(random.Random(0), 60))] * 6
    assert [
        row.kept for row in apply_quality_rules(documents(spark, rows)).collect()
    ] == [True] * 6
