"""Test SimHash fingerprints, Golay keys and near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from forumlake.llm.buckets import split_oversized_buckets
from forumlake.llm.golay import decode, nearby_indices
from forumlake.llm.near_duplicates import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from forumlake.sources.scratch import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    documents_from_texts,
    prose,
    table,
)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def flip_random_bits(rng, bits, count):
    return to_signed_int64(bits ^ sum(1 << bit for bit in rng.sample(range(64), count)))


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def test_segments_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(0)
    segments = rng.integers(0, 1 << 23, 50_000, np.int32)
    flipped = (
        segments
        ^ (1 << rng.integers(0, 23, len(segments)))
        ^ (1 << rng.integers(0, 23, len(segments)))
    )
    keys, flipped_keys = (
        np.split(indices, np.cumsum(n)[:-1])
        for n, indices in map(nearby_indices, (segments, flipped))
    )
    assert set(map(len, keys)) == {1, 6} and len(set(decode(segments))) == 4096
    assert all(set(a) & set(b) for a, b in zip(keys, flipped_keys))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_groups_exactly_the_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    originals = [to_signed_int64(rng.getrandbits(64)) for _ in range(3000)]
    pairs = [
        (bits, flip_random_bits(rng, bits, max_distance + (i % 4 == 0)))
        for i, bits in enumerate(originals)
    ]
    nodes = table(
        spark, {(bits,) for pair in pairs for bits in pair}, "fingerprint long"
    )
    expected = {
        bits: min(pair)
        for pair in pairs
        for bits in pair
        if 0 < distance(*pair) <= max_distance
    }
    assert dict(fingerprint_components(nodes, max_distance).collect()) == expected


def test_dense_cluster_matches_brute_force_with_split_buckets(spark):
    rng = random.Random(0)
    cluster = list(
        {flip_random_bits(rng, -12345, rng.randint(1, 4)) for _ in range(400)}
    )
    actual = dict(
        fingerprint_components(
            table(spark, zip(cluster), "fingerprint long"), 3, bucket_size=60
        ).collect()
    )
    assert {bits: actual.get(bits, bits) for bits in cluster} == brute_force_components(
        cluster, lambda a, b: distance(a, b) <= 3
    )


def test_splitting_caps_bucket_size_and_preserves_near_duplicate_pairs(spark):
    rng = random.Random(1)
    cluster = {rng.getrandbits(12) << 20 for _ in range(500)}
    members = table(
        spark, [(bits, 0xFFFF) for bits in cluster], "fingerprint long, mask long"
    )
    buckets = defaultdict(set)
    for bits, mask in split_oversized_buckets(
        members, 3, 32, ScratchSpace(spark, "test")
    ).collect():
        buckets[mask, bits & mask].add(bits)
    candidate_pairs = {
        pair for bucket in buckets.values() for pair in combinations(sorted(bucket), 2)
    }
    assert max(map(len, buckets.values())) <= 32
    assert candidate_pairs >= {
        pair for pair in combinations(sorted(cluster), 2) if distance(*pair) <= 3
    }


def test_groups_match_brute_force(spark, as_if_huge):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "two  WORDS",
        "a b " * 40_000 + "c d " * 39_000,
        *["same"] * 20,
    ]
    for _ in range(6):
        words = prose(rng, 600).split()
        for _ in range(8):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    fingerprints = list(map(fingerprint, texts))
    groups = brute_force_components(
        range(len(texts)), lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 3
    )
    expected = [
        (doc_id, bits, groups[doc_id]) for doc_id, bits in enumerate(fingerprints)
    ]
    assert any(distance(bits, fingerprints[group]) > 3 for _, bits, group in expected)
    assert (
        sorted(near_duplicate_groups(documents_from_texts(spark, texts)).collect())
        == expected
    )


def test_keeps_one_row_per_group(spark):
    docs = documents(
        spark,
        [
            (5, "a b c"),
            (2, "A B C"),
            (2, "A B C"),
            (7, "x y z"),
            (8, None),
            (9, ""),
            (None, "q"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        2: 1,
        7: 1,
        8: 1,
        None: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents_from_texts(spark, [])).isEmpty()
