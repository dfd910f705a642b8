"""Test token counts and token files against the `tokenizers` library's encoding of unchunked texts."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from forumlake.llm import token_files
from forumlake.llm.chunks import split_into_chunks, iter_bounded_batches
from forumlake.llm.shards import Shard, ShardWriter, bit_width
from forumlake.llm.token_counts import count_tokens, merged_length
from forumlake.llm.token_files import read_token_files, write_token_files
from forumlake.llm.tokenization import tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, documents_from_texts, prose

FRAGMENTS = [
    *" \n\t.,'|1aZéà×漢😀\x1c\x85\xa0 　́",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_path()))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = ("".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300))
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        prose(rng, 30_000),
        "ab" * 50_000,
        " " * 5_000,
    ]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def stored(spark, output_dir):
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts):
    chunks = split_into_chunks(pa.array(["skipped", *texts])[1:])
    encoded_chunks = [
        encode_token_ids(tokenizer, chunk) for chunk in chunks.distinct[chunks.indices]
    ]
    actual = [
        sum(encoded_chunks[start:stop], [])
        for start, stop in zip(chunks.bounds, chunks.bounds[1:])
    ]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_large_batches_are_halved_until_they_fit():
    batch = pa.record_batch({"text": ["x" * (size << 18) for size in (20, 7, 7, 7)]})
    assert [
        len(sub_batch) for sub_batch in iter_bounded_batches([batch[:0], batch])
    ] == [1, 1, 2]


def test_bpe_merges_lowest_rank_first_and_breaks_ties_left_to_right():
    assert merged_length("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 3
    assert merged_length("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert merged_length("", {}) == 0


def test_token_counts_match_tokenizers_library(spark, tokenizer, texts):
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    expected = [
        (doc_id, len((text or "").encode()), len(encode_token_ids(tokenizer, text)))
        for doc_id, text in rows
    ]
    assert count_tokens(documents(spark, rows), tokenizer_path()).collect() == expected
    assert count_tokens(documents_from_texts(spark, []), tokenizer_path()).isEmpty()


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents_from_texts(spark, []), tokenizer_path("word_bpe_49k.json")
        )


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [bit_width(size) for size in (1, 2, 3, 50_257, 65_536, 65_537)] == [
        1,
        1,
        2,
        16,
        16,
        17,
    ]


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 32])
def test_shard_round_trips_arbitrary_token_ranges(width):
    rng = np.random.default_rng(width)
    blocks = [rng.integers(0, 1 << width, size) for size in (3, 1, 0, 64, 9, 0)]
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, width)
    for doc_id, ids in enumerate(blocks):
        writer.append(doc_id, ids)
    writer.finish()
    data = stream.getvalue()
    shard = Shard(pa.BufferReader(data))
    all_ids = np.concatenate(blocks).tolist()

    assert len(data) == writer.n_bytes
    assert np.diff(shard.index["offset"]).tolist() == [
        (len(ids) * width + 7) // 8 for ids in blocks[:-1]
    ]
    assert [shard.document(i).tolist() for i in range(6)] == [
        ids.tolist() for ids in blocks
    ]
    for start, stop in np.sort(rng.integers(0, len(all_ids) + 1, (100, 2))):
        assert shard.ids(start, stop).tolist() == all_ids[start:stop]
    with pytest.raises(ValueError, match="not a complete shard"):
        Shard(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_contain_all_documents_in_order(spark, texts, tmp_path, name):
    rows = [(None, "no id"), (0, None), *enumerate(texts)]
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    docs = documents(spark, random.Random(0).sample(rows, len(rows)))
    output_dir = tmp_path / "token files"
    manifest = write_token_files(
        docs, str(output_dir), tokenizer_path(name), end_id=2, shard_bytes=4_000
    ).collect()

    expected_ids = [[*encode_token_ids(tokenizer, text), 2] for _, text in rows]
    starts = accumulate(map(len, expected_ids), initial=0)
    assert stored(spark, output_dir) == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, expected_ids)
    ]
    assert len(manifest) > 4
    assert {row.file: row.n_bytes for row in manifest} == {
        f.name: f.stat().st_size for f in output_dir.glob("shards/*")
    }


def test_shards_from_failed_task_attempts_are_ignored(spark, tmp_path, monkeypatch):
    original_encoded = token_files._encoded

    def fail_on_first_attempt(*args):
        yield from original_encoded(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    monkeypatch.setattr(token_files, "_encoded", fail_on_first_attempt)
    write_token_files(
        documents_from_texts(spark, ["a"] * 8),
        str(tmp_path),
        tokenizer_path(),
        end_id=2,
        shard_bytes=1,
    )
    assert len(list(tmp_path.glob("shards/*"))) == 16
    assert stored(spark, tmp_path) == [
        (doc_id, 2 * doc_id, 2, [64, 2]) for doc_id in range(8)
    ]


def test_write_handles_empty_input_and_rejects_existing_path_and_invalid_end_id(
    spark, tmp_path
):
    assert write_token_files(
        documents_from_texts(spark, []), str(tmp_path), tokenizer_path(), end_id=2
    ).isEmpty()
    assert stored(spark, tmp_path) == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents_from_texts(spark, ["a"]),
            str(tmp_path),
            tokenizer_path(),
            end_id=2,
        )
    with pytest.raises(ValueError, match="end id"):
        write_token_files(
            documents_from_texts(spark, ["a"]),
            str(tmp_path),
            tokenizer_path(),
            end_id=1 << 16,
        )
