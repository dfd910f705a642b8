"""Test the predefined queries on sample tables, and the pipeline on synthetic documents with injected defects."""

import hashlib
import html
import os
import platform
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forumlake.llm import queries
from forumlake.llm.memory import release_memory
from forumlake.llm.token_files import read_token_files
from forumlake.llm.tokenization import tokenizer_path
from forumlake.session import configured
from forumlake.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, table


@pytest.fixture
def sample(sample_dumps):
    return str(sample_dumps / "sf0.01")


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(rows, labels=(), items=()):
        documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        table(spark, labels, "doc_id long, quality int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        table(spark, items, "item_id long, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_classifier_accuracy_on_held_out_sample(spark, sample):
    scored_rows = (
        queries.quality_scores(spark, sample)
        .join(queries.read_table(spark, sample, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in scored_rows if row.held_out])
        >= 0.98
    )


def test_outlier_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, sample
):
    labelled_results = queries.quality_outliers(spark, sample).join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    keep_flags = labelled_results.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rate_by_quality = dict(keep_flags.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_quality[1] >= 0.99 and keep_rate_by_quality[0] <= 0.05


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_article(page_html):
        blocks = re.split(
            "<(?:p|h1)>",
            page_html[page_html.index("<article>") : page_html.index("</article>")],
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = queries.read_table(spark, sample, "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_article(page.html), len(text))
        for page in pages
    ]
    assert sorted(queries.page_texts(spark, sample).collect()) == sorted(expected)


def test_digests_hash_sorted_item_ids_and_rule_based_spans(spark, write_tables):
    data_dir = write_tables(
        [(1, "+4111111111119 or a@b.c")], items=[(9, "a b"), (10, "OR")]
    )
    assert queries.benchmark_overlap(spark, data_dir).collect() == [
        (1, 5, 3, 2, sha256("10,9"), True, "15:21")
    ]
    spans = "phone:0:14,card:1:14,email:18:23"
    assert queries.personal_data_spans(spark, data_dir).collect() == [
        (1, 1, 0, 1, 1, sha256(spans), spans, 0)
    ]


def test_each_stage_removes_only_its_injected_defects(spark, write_tables, tmp_path):
    rng = random.Random(0)
    texts, benchmark_text = [prose(rng, 100) for _ in range(120)], prose(rng, 30)
    texts += [" | ".join(prose(rng, 100).split()) for _ in range(30)]
    texts += [
        texts[0],
        texts[1].replace("\n", " ") + "\n",
        f"{prose(rng, 60)} {benchmark_text}",
    ]
    rows = [(doc_id, text, None, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    data_dir = write_tables(
        rows,
        [(doc_id, int(doc_id < 120)) for doc_id in range(150)],
        [(0, benchmark_text)],
    )

    docs, doc_ids_by_stage = queries.read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_dtypes = (
            materialize(stage(spark, docs, data_dir), "test"),
            docs.dtypes,
        )
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage[:3] == [
        [*range(120), 150, 151, 152],
        [*range(120), 152],
        [*range(120)],
    ]
    assert Counter(doc_id % 2 for doc_id in doc_ids_by_stage[3]) == {0: 86, 1: 34}

    report = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
        .orderBy("start")
        .collect()
    )
    token_rows = (
        read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    )
    assert [(row.doc_id, row.ids_crc32) for row in report] == [
        (row.doc_id, zlib.crc32(row.ids)) for row in token_rows
    ]
    token_ids = [np.frombuffer(row.ids, "<u4")[:-1].tolist() for row in token_rows]
    assert Tokenizer.from_file(str(tokenizer_path())).decode_batch(token_ids) == [
        texts[doc_id] for doc_id in doc_ids_by_stage[3]
    ]


def test_tokenizer_is_loaded_once_per_worker(spark, as_if_huge, tmp_path, monkeypatch):
    load_log_path = tmp_path / "loads"

    class TokenizerSpy:
        @staticmethod
        def from_str(tokenizer_json):
            with load_log_path.open("a") as log:
                log.write(f"{os.getpid()}\n")
            return Tokenizer.from_str(tokenizer_json)

    monkeypatch.setattr("forumlake.llm.token_files.Tokenizer", TokenizerSpy)
    docs = documents(spark, [(doc_id, "some words") for doc_id in range(400)])
    with configured(spark, "spark.sql.shuffle.partitions", "40"):
        assert queries.write_and_report_tokens(docs).count() == 400
    assert set(Counter(load_log_path.read_text().split()).values()) == {1}


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="Only glibc hands freed memory back on request",
)
def test_stages_release_freed_worker_memory(spark, write_tables):
    def measure_released_memory(batches):
        def get_rss_mb():
            return (
                int(
                    re.search(
                        r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text()
                    )[1]
                )
                >> 10
            )

        for _ in batches:
            rss_before = get_rss_mb()
            release_memory()
            yield pa.record_batch({"megabytes": [rss_before - get_rss_mb()]})

    def measure_max_released_mb():
        # Idle workers are reused in rotation, so running enough tasks reaches all of them.
        return max(
            spark.range(64, numPartitions=64)
            .mapInArrow(measure_released_memory, "megabytes long")
            .collect()
        ).megabytes

    rng = random.Random(0)
    rows = [(doc_id, prose(rng, 500)) for doc_id in range(600)]
    data_dir = write_tables(rows, [(doc_id, doc_id % 2) for doc_id, _ in rows])
    measure_max_released_mb()
    for stage in (corpus_pipeline.filter_quality, corpus_pipeline.encode):
        stage(
            spark, queries.read_table(spark, data_dir, "documents"), data_dir
        ).collect()
        assert measure_max_released_mb() < 20


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_pipeline_handles_empty_labels_and_benchmark(spark, write_tables, texts):
    report = corpus_pipeline.run(spark, write_tables([*enumerate(texts)] * 2)).collect()
    assert sorted(row.doc_id for row in report) == [
        doc_id for doc_id, text in enumerate(texts) if (text or "").strip()
    ]
