"""Group documents by the Hamming distance of their SimHash fingerprints, using Golay-code keys to generate candidates.

To match at distance d, the fingerprint is split into a ring of d + 1 blocks. By the pigeonring principle (Qin and
Xiao, 2018), two fingerprints within that distance agree on some block such that the next two blocks differ in at most
two bits. A bucket key therefore combines one block with the index of a Golay codeword near the segment that follows it.
For d = 3 this gives about 21 keys of 28 bits per fingerprint, with no false negatives.

Identical fingerprints are deduplicated into one node. Candidates that share a key are verified within each bucket, and
each task emits only the edges needed to preserve connectivity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    explode_outer,
    expr,
    inline,
    nvl,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from forumlake.llm.buckets import (
    BUCKET_SIZE,
    FINGERPRINT_BITS,
    blocks,
    build_bit_mask,
    split_oversized_buckets,
)
from forumlake.llm.golay import SEGMENT_BITS, TOLERATED_ERRORS, nearby_indices
from forumlake.llm.text import text_or_empty
from forumlake.operators.graphs import connected_components
from forumlake.operators.skew import skew_join
from forumlake.sources.scratch import ScratchSpace, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_HASHES_PER_BATCH = 1 << 16
_MEMBERS_PER_BATCH = 1 << 18


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of non-null text as a signed long: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts. Text
    shorter than a shingle is treated as one shingle, and text without words has a fingerprint of zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null text is treated as empty, and its zero fingerprint is matched like any other. Rows that share an id are
    fingerprinted independently. Rows with a null id still connect others; a group of only such rows has a null
    `component_id`.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", simhash(text_or_empty(), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    with ScratchSpace(docs.sparkSession, "near_duplicates") as scratch:
        nodes = scratch.save(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        components = fingerprint_components(nodes, max_distance)
        members = scratch.save(
            nodes.join(components, "fingerprint", "left").withColumn(
                "component", nvl("component", "fingerprint")
            )
        )
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        groups = materialize(
            skew_join(members, component_ids, "component").select(
                "fingerprint", "component_id"
            ),
            "groups",
        )
    return skew_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, one is kept per distinct text. Rows with a null id are deduplicated the same way.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = (
        groups.groupBy("doc_id")
        .agg(expr("bool_or(doc_id = component_id) AS leads"))
        .filter("NOT leads")
    )
    hashed_docs = docs.select(
        "doc_id", xxhash64(text_or_empty()).alias("digest"), struct("*").alias("row")
    )
    canonical_docs = skew_join(
        hashed_docs,
        materialize(duplicate_ids.select("doc_id"), "followers"),
        "doc_id",
        "left_anti",
    )
    return canonical_docs.dropDuplicates(["doc_id", "digest"]).select("row.*")


def fingerprint_components(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Map each distinct `fingerprint` in `nodes` that has a near match to the smallest one in its `component`."""
    with ScratchSpace(nodes.sparkSession, "golay_buckets") as scratch:
        members = split_oversized_buckets(
            _assign_golay_buckets(nodes, max_distance),
            max_distance,
            bucket_size,
            scratch,
            ["codeword"],
        )
        # Oversized buckets have already been split, so each collected list fits in one task.
        buckets = (
            members.groupBy(expr("fingerprint & mask"), "codeword", "mask")
            .agg(collect_list("fingerprint").alias("members"))
            .filter("size(members) > 1")
        )

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buckets_per_step = max(1, _MEMBERS_PER_BATCH // bucket_size)
            for batch in batches:
                for start in range(0, len(batch), buckets_per_step):
                    yield _find_spanning_edges(
                        batch["members"][start : start + buckets_per_step], max_distance
                    )

        edges = buckets.select("members").mapInArrow(
            find_edges, "source long, target long"
        )
        return connected_components(edges).toDF("fingerprint", "component")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, _HASH_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_golay_buckets(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per block `mask` and `codeword` near the segment after that block."""

    @arrow_udf("array<int>")
    def find_codewords(segments: pa.Array) -> pa.Array:
        counts, indices = nearby_indices(segments.to_numpy().astype(np.int32))
        return pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), indices
        )

    ring_blocks = blocks(max_distance + 1)
    segment_mask = build_bit_mask(
        range(min(SEGMENT_BITS, TOLERATED_ERRORS * min(map(len, ring_blocks))))
    )

    def build_mask_and_segment(block: range) -> Column:
        rotated = f"shiftrightunsigned(fingerprint, {block.stop}) | shiftleft(fingerprint, -{block.stop})"
        return expr(
            f"struct({build_bit_mask(block)}L AS mask, ({rotated}) & {segment_mask} AS segment)"
        )

    segments = nodes.select(
        "fingerprint", inline(array(*map(build_mask_and_segment, ring_blocks)))
    )
    return segments.select(
        "fingerprint",
        "mask",
        explode_outer(find_codewords("segment")).alias("codeword"),
    )


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket and return edges from each fingerprint to the smallest in its component."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = pc.list_value_length(buckets).to_numpy()
    remaining_in_bucket = (
        np.repeat(np.cumsum(sizes), sizes) - np.arange(len(fingerprints)) - 1
    )
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    indices = np.arange(len(fingerprints))
    for offset in range(1, sizes.max()):
        indices = indices[remaining_in_bucket[indices] >= offset]
        differing_bits = (fingerprints[indices] ^ fingerprints[indices + offset]).view(
            np.uint64
        )
        match_indices = indices[np.bitwise_count(differing_bits) <= max_distance]
        roots = _union_find(roots, nodes[match_indices], nodes[match_indices + offset])
    is_non_root = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"source": distinct[is_non_root], "target": distinct[roots[is_non_root]]}
    )


def _union_find(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Merge `sources` with `targets` by vectorised union-find and return the smallest node in each node's set."""
    while (roots[sources] != roots[targets]).any():
        pairs = np.sort([roots[sources], roots[targets]], axis=0)
        np.minimum.at(roots, pairs[1], pairs[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
