"""Count byte-pair encoding (BPE) tokens without producing token ids.

Each pre-tokenized piece starts as a linked list of single bytes, with mergeable adjacent pairs on a heap. The
lowest-ranked pair is merged until none remain. Every merge removes one symbol, so the token count is the number of
bytes minus the number of merges.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from forumlake.llm.chunks import (
    CHUNK_CACHE_SIZE,
    split_into_chunks,
    iter_bounded_batches,
)
from forumlake.llm.text import text_or_empty
from forumlake.llm.tokenization import (
    encode_plain_word,
    is_plain_byte_level,
    read_settings,
)

Ranks = dict[tuple[str, str], int]


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 text size (`n_bytes`) and token count (`n_tokens`).

    No BOS or EOS token is added. A special token in the text counts as one token. Null text is treated as empty and
    has no tokens. Rows are not deduplicated. A piece of n bytes takes O(n log n) time, even when it is very long.
    """
    settings = read_settings(tokenizer_file)
    if not is_plain_byte_level(settings):
        raise ValueError(
            f"{tokenizer_file} is not a plain byte-level byte-pair tokenizer"
        )
    # Older tokenizer files store each merge as a space-separated string.
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in settings["model"]["merges"]
    )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        {tuple(pair): rank for rank, pair in enumerate(merges)}
    )
    added_tokens = sorted(
        (token["content"] for token in settings["added_tokens"]), key=len, reverse=True
    )
    special_token_pattern = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        ranks = broadcast_ranks.value

        @lru_cache(CHUNK_CACHE_SIZE)
        def count_chunk_tokens(chunk: str) -> int:
            if word := encode_plain_word(chunk):
                return merged_length(word, ranks)
            parts = special_token_pattern.split(chunk)
            pieces = (
                piece
                for part in parts
                for piece, _ in pre_tokenizer.pre_tokenize_str(part)
            )
            return len(parts) - 1 + sum(merged_length(piece, ranks) for piece in pieces)

        for batch in iter_bounded_batches(batches):
            chunks = split_into_chunks(batch["text"])
            n_tokens = chunks.sum_per_text(
                np.fromiter(map(count_chunk_tokens, chunks.distinct), np.int32)
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    count_fields = [StructField(name, LongType()) for name in ("n_bytes", "n_tokens")]
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        count_partition_tokens, StructType([texts.schema["doc_id"], *count_fields])
    )


def merged_length(piece: str, ranks: Ranks) -> int:
    """Count the symbols left after applying all BPE merges to the characters of `piece`. Ties merge leftmost first."""
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(piece)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing empty string is a sentinel for both ends of the list (via index -1). It never merges.
    symbols = [*piece, ""]
    next_index = list(range(1, len(piece) + 1))
    prev_index = list(range(-1, len(piece)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        # A heap entry is stale if either of its symbols was merged after it was pushed.
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] + symbols[right]
        predecessor = prev_index[left]
        successor = next_index[right]
        symbols[left], symbols[right] = merged, ""
        next_index[left], prev_index[successor] = successor, left
        n_merges += 1
        if (rank := ranks.get((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return len(piece) - n_merges
