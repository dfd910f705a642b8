"""Tokenize documents and store their bit-packed token ids in `doc_id` order.

The output folder contains `shards/`, in the `forumlake.llm.shards` format, and `manifest/`, a Parquet table with one
row per shard. Every task attempt writes shards under unique names, and Spark commits the manifest rows of one attempt
per task. Orphan files from a lost executor are not in the manifest and are never read.
"""

import json
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from forumlake.llm.chunks import (
    CHUNK_CACHE_SIZE,
    split_into_chunks,
    iter_bounded_batches,
)
from forumlake.llm.memory import release_memory, releasing_memory
from forumlake.llm.shards import Shard, ShardWriter, bit_width
from forumlake.llm.text import text_or_empty
from forumlake.llm.tokenization import (
    encode_plain_word,
    is_plain_byte_level,
    read_settings,
    vocabulary_size,
)
from forumlake.sizing import SHUFFLE_PARTITIONS
from forumlake.sources.files import qualified

SHARD_BYTES = 256 << 20

_MANIFEST_SCHEMA = (
    "task int, number int, file string, n_documents long, n_tokens long, n_bytes long"
)
_IDS_PER_READ = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, and return the manifest.

    `folder` must be accessible from every executor and must not already contain token files. Null text is treated as
    empty and produces only `end_id`. Null `doc_id` values sort first. Rows with a duplicate `doc_id` are all written,
    ordered by text hash. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    settings = read_settings(tokenizer_file)
    vocab_size = vocabulary_size(settings)
    if not 0 <= end_id < vocab_size:
        raise ValueError(
            f"The end id {end_id} is not among the tokenizer's {vocab_size} ids"
        )
    broadcast = spark.sparkContext.broadcast({"json": json.dumps(settings)})
    may_cut = is_plain_byte_level(settings)
    location = qualified(spark, f"{folder}/shards")

    @releasing_memory
    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(location)
        partition_id = TaskContext.get().partitionId()
        documents = _encoded(
            batches, _get_cached_tokenizer(broadcast.value), may_cut, end_id
        )
        for i, first_document in enumerate(documents):
            name = f"{partition_id:06}-{i:04}-{uuid.uuid4().hex}.tokens"
            file_system.create_dir(path)
            with file_system.open_output_stream(
                f"{path}/{name}", buffer_size=1 << 20
            ) as stream:
                writer = ShardWriter(stream, bit_width(vocab_size))
                writer.append(*first_document)
                while writer.n_bytes < shard_bytes and (
                    document := next(documents, None)
                ):
                    writer.append(*document)
                writer.finish()
            keys = {
                "task": pa.array([partition_id], pa.int32()),
                "number": pa.array([i], pa.int32()),
                "file": [name],
            }
            stats = {
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
                "n_bytes": [writer.n_bytes],
            }
            yield pa.record_batch(keys | stats)

    # Sort before tokenizing, because range partitioning evaluates its input an extra time to sample the boundaries.
    sort_keys = ("doc_id", xxhash64("text"))
    df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    manifest = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shards, _MANIFEST_SCHEMA)
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: `file` in `shards/`, global token offset `start`, n_documents, n_tokens and n_bytes."""
    offset_expr = "sum(n_tokens) OVER (ORDER BY task, number) - n_tokens AS start"
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.selectExpr(
        "file", offset_expr, "n_documents", "n_tokens", "n_bytes"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: doc_id, global token offset `start`, n_tokens, and `ids` as little-endian uint32."""
    location = qualified(spark, f"{folder}/shards")

    @releasing_memory
    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(location)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_document_batches(Shard(file), entry["start"])

    # An explicit partition count stops AQE from coalescing these small but expensive rows into a single task.
    shards = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(SHUFFLE_PARTITIONS.of(spark))
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _get_cached_tokenizer(broadcast_value: dict) -> Tokenizer:
    """Return the tokenizer, caching it in the broadcast value that a worker reuses across all tasks of a stage.

    Each tokenizer instance leaks a few megabytes in its process once used, so creating one per task would add up.
    """
    if "tokenizer" not in broadcast_value:
        broadcast_value["tokenizer"] = Tokenizer.from_str(broadcast_value["json"])
        # Parsing allocates far more memory than the loaded tokenizer needs.
        release_memory()
    return broadcast_value["tokenizer"]


def _encoded(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, may_cut: bool, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    model = tokenizer.model

    # Encode one chunk at a time. The batch API would spawn threads, but each task has only one core.
    @lru_cache(CHUNK_CACHE_SIZE if may_cut else 0)
    def encode_chunk(chunk: str) -> bytes:
        if may_cut and (word := encode_plain_word(chunk)):
            return array("I", [token.id for token in model.tokenize(word)]).tobytes()
        return array(
            "I", tokenizer.encode(chunk, add_special_tokens=False).ids
        ).tobytes()

    for batch in iter_bounded_batches(batches):
        encoded = split_into_chunks(batch["text"], may_cut).encoded(
            encode_chunk, np.uint32
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            yield doc_id, np.append(ids, np.uint32(end_id))


def _read_document_batches(shard: Shard, shard_offset: int) -> Iterator[pa.RecordBatch]:
    for start_doc, end_doc in shard.runs(_IDS_PER_READ):
        entries = shard.index[start_doc:end_doc]
        offsets = shard.starts[start_doc : end_doc + 1]
        buffers = [
            (4 * (offsets - offsets[0])).astype(np.int32),
            shard.ids(offsets[0], offsets[-1]),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(entries), [None, *map(pa.py_buffer, buffers)]
                ),
            }
        )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else location)
