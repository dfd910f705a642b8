"""Test source targets against iterative redistribution, and check the properties of pivotal rounding."""

import random
from collections import Counter

import pytest

from forumlake.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import documents, documents_from_texts, table

WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(spark, sizes_and_sources):
    return documents(
        spark,
        [
            (n, "w " * size, None, source)
            for n, (size, source) in enumerate(sizes_and_sources)
        ],
    )


def redistribute_targets(sizes, weights):
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped.keys()
        )
        targets = {name: capped.get(name, scale * weights[name]) for name in sizes}
        if not (
            newly_capped := {
                name: 3 * size
                for name, size in sizes.items()
                if targets[name] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def test_plan_meets_capped_targets_and_is_deterministic(spark):
    rng = random.Random(0)
    doc_counts = {"B": 2, "a": 400, "a10": 40, "a2": 90, "é": 1, "😀": 30, None: 60}
    rows = [
        (rng.randint(0, 60), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    docs = make_sized_documents(spark, rows)
    plan = (
        plan_mix(docs, cyclic_weights(docs, [5, 2, 1]), fan_in=5)
        .orderBy("doc_id")
        .collect()
    )

    sizes = {
        name: sum(size for size, source in rows if source == name)
        for name in doc_counts
    }
    targets = redistribute_targets(sizes, dict(zip(doc_counts, [5, 2, 1] * 3)))
    assert [(row.size, row.source) for row in plan] == rows and targets[
        "B"
    ] == 3 * sizes["B"]
    for name, target in targets.items():
        source_rows = [row for row in plan if row.source == name]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[name]
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 30
        assert all(
            abs(row.copies - target / sizes[name]) < 1
            for row in source_rows
            if row.size
        )
    assert (
        plan_mix(docs.repartition(3), cyclic_weights(docs, [5, 2, 1]), fan_in=5)
        .orderBy("doc_id")
        .collect()
        == plan
    )


def test_weights_cycle_in_source_order_across_partitions(spark, as_if_huge):
    sources = [*sorted(["", *map(str, range(40))]), None]
    weights = cyclic_weights(
        make_sized_documents(spark, [(1, source) for source in sources]), [5, 2, 1]
    )
    assert dict(weights.collect()) == dict(zip(sources, [5, 2, 1] * 14))


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = make_sized_documents(
        spark, [(size, "a") for size in (1, 10, 100) for _ in range(2000)]
    )
    plans = [
        plan_mix(
            docs, table(spark, [("a", 1.0)], WEIGHTS_SCHEMA), share=0.3, seed=seed
        ).collect()
        for seed in (1, 2)
    ]
    for plan in plans:
        sampled_counts = Counter(row.size for row in plan if row.copies)
        assert all(540 < sampled_counts[size] < 660 for size in (1, 10, 100))
    assert set(plans[0]) != set(plans[1])


def test_upsampling_preserves_all_columns(spark, as_if_huge):
    rows = [
        *[(1, "a b", None, "x")] * 2,
        (None, "c " * 200_000),
        (2, None),
        (3, " "),
        (4, "d", "", "y"),
    ]
    docs = documents(spark, rows)
    mixed_df = mix_sources(
        docs,
        table(spark, [("x", 1.0), (None, 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA),
        share=10,
    )
    assert mixed_df.columns == docs.columns and Counter(
        row.doc_id for row in mixed_df.collect()
    ) == {1: 6, None: 3}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_samples_no_documents(spark, texts):
    docs = documents_from_texts(spark, texts)
    plan = plan_mix(docs, cyclic_weights(docs, [1])).select(
        "source_size", "target", "copies"
    )
    assert plan.collect() == [(0, 0.0, 0)] * len(texts)
