"""Test the quality classifier on held-out texts, and its solver against a grid-search optimum."""

import random

import numpy as np
import pytest

from forumlake.llm.quality_classifier import dual_coordinate_descent, fit_quality_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"
# Corruptions applied to the synthetic texts to create low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:5] for _ in range(20)),
]


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(0)
    texts = [prose(rng, rng.choice([20, 80, 400])) for _ in range(300)]
    return [
        (TEXT_CORRUPTIONS[n % 3](text.split()), 0) if n % 5 == 0 else (text, 1)
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("max_examples", [1000, 120], ids=["all examples", "a sample"])
def test_classifies_held_out_texts(spark, labelled, max_examples):
    docs = documents_from_texts(spark, [text for text, _ in labelled])
    labels = table(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(labelled[:200])],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs, labels, max_examples=max_examples)
    filtered_df = model.keep_good(docs.filter("doc_id >= 200"))
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(200, 300) if labelled[doc_id][1]
    }

    refit_model = fit_quality_model(
        docs.repartition(3), labels.union(labels), max_examples=max_examples
    )
    assert np.array_equal(refit_model.weights, model.weights)


def test_score_uses_full_text_and_ignores_other_columns(spark, labelled, as_if_huge):
    rows = [
        *enumerate(text for text, _ in labelled),
        *((1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    labels = [
        *((doc_id, label) for doc_id, (_, label) in enumerate(labelled)),
        (1000, 1),
        (1001, None),
        (None, 0),
    ]
    model = fit_quality_model(
        documents(spark, rows), table(spark, labels, LABELS_SCHEMA)
    )
    long_text = prose(random.Random(1), 100_000)
    edge_cases = [
        (1, None),
        (None, "", "en", "a"),
        (2, "x y", "de"),
        (3, "x y"),
        (4, long_text),
        (5, long_text + " | A!!"),
    ]
    scores = [row.score for row in model.score(documents(spark, edge_cases)).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3] and scores[4] > scores[5]


@pytest.mark.parametrize(
    ("labels", "side"),
    [([], 0), ([(0, 1), (0, 0), (1, None)], 0), ([(0, 1)], 1), ([(0, 0), (9, 1)], -1)],
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, side):
    docs = documents_from_texts(spark, ["a b", None])
    model = fit_quality_model(docs, table(spark, labels, LABELS_SCHEMA), hash_bits=8)
    assert {np.sign(row.score - 0.5) for row in model.score(docs).collect()} == {side}


def test_empty_input_returns_no_scores(spark):
    docs = documents_from_texts(spark, [])
    assert (
        fit_quality_model(docs, table(spark, [(0, 1)], LABELS_SCHEMA))
        .score(docs)
        .isEmpty()
    )


def test_solver_objective_is_close_to_grid_search_optimum():
    rng = np.random.default_rng(0)
    labels = rng.choice([-1.0, 1.0], 60)
    points = rng.normal(size=(60, 2)) + labels[:, None] * [1.0, 0.3] + 0.4

    def objective(hyperplanes):
        hinge_losses = np.maximum(
            0, 1 - labels * (hyperplanes[:, :2] @ points.T + hyperplanes[:, 2:])
        )
        return (hyperplanes**2).sum(axis=1) / 2 + 0.3 * hinge_losses.sum(axis=1)

    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], labels, 2, 0.3
    )
    grid = np.mgrid[-2:2:0.1, -2:2:0.1, -2:2:0.1].reshape(3, -1).T
    assert objective(np.array([[*weights, bias]]))[0] <= 1.01 * objective(grid).min()
