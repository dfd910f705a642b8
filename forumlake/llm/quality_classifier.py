"""Classify document quality with an SVM over naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams of tokens and of token shapes, which generalise to unseen words and
languages. Spark counts each n-gram per class over all labelled rows. The binary features are scaled by their log-count
ratios, and a linear model with hinge loss is fitted to them by dual coordinate descent (Hsieh et al., 2008).
"""

import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    expr,
    xxhash64,
)
from xxhash import xxh32_intdigest

from forumlake.llm.chunks import (
    CHUNK_CACHE_SIZE,
    split_into_chunks,
    iter_bounded_batches,
)
from forumlake.llm.memory import releasing_memory
from forumlake.llm.text import text_or_empty
from forumlake.operators.skew import skew_join
from forumlake.sources.scratch import ScratchSpace, shuffle_cleanup

HASH_BITS = 20
MAX_EXAMPLES = 8_000
THRESHOLD = 0.5

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_TOKEN_NGRAMS, _SHAPE_NGRAMS = 2, 4
# Fibonacci hashing: multiplying by 2^64 divided by the golden ratio mixes a value into the upper bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sigmoid slope at which a text on the margin boundary scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0
_TOLERANCE = 0.05
_MAX_EPOCHS = 40


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model, with a log-count ratio and a linear weight for each hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a `score` between 0 and 1, where 0.5 or more predicts good quality.

        Scoring uses the full text and no other column. Null or empty text has no n-grams and is scored by the bias.
        """
        return docs.select("doc_id", self._score(docs).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns."""
        return docs.filter(self._score(docs) >= threshold)

    def _score(self, docs: DataFrame) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.ratios, self.weights, self.bias)
        )

        @arrow_udf("double")
        @releasing_memory
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ratios, weights, bias = broadcast_model.value
            for ngram_sets in _ngram_sets(batches, len(ratios).bit_length() - 1):
                margins = np.array(
                    [
                        _normalised_ratios(ngrams, ratios) @ weights[ngrams] + bias
                        for ngrams in ngram_sets
                    ],
                    float,
                )
                yield pa.array(0.5 + 0.5 * np.tanh(0.5 * _SCORE_SLOPE * margins))

        return score_batches(text_or_empty())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    penalty: float = 10.0,
    smoothing: float = 1.0,
    hash_bits: int = HASH_BITS,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train on the documents that `labels` (`doc_id` and `label_col`) marks as good (1) or poor (0).

    N-gram counts cover all labelled rows. The SVM is fitted on at most `max_examples` distinct texts, sampled by hash.
    A higher `penalty` (the SVM's C) tolerates fewer training errors. Null labels and documents with conflicting labels
    are ignored. With only one class, the model always predicts that class; with no examples, every text scores 0.5.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter("label = highest")
        .selectExpr("doc_id", "int(label) > 0 AS is_good")
    )

    @arrow_udf("array<int>")
    @releasing_memory
    def extract_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ngram_sets in _ngram_sets(batches, hash_bits):
            yield pa.array(ngram_sets, pa.list_(pa.int32()))

    with shuffle_cleanup(docs.sparkSession), ScratchSpace(
        docs.sparkSession, "quality_examples"
    ) as scratch:
        labelled = skew_join(docs.select("doc_id", "text"), consistent_labels, "doc_id")
        examples, metrics = scratch.save_and_measure(
            labelled.select(
                "is_good",
                extract_ngrams(text_or_empty()).alias("ngrams"),
                xxhash64(text_or_empty()).alias("lot"),
            ),
            total=count("*"),
            good=count_if("is_good"),
        )
        if metrics["good"] in (0, metrics["total"]):
            zeros = np.zeros(1 << hash_bits, np.float32)
            return QualityModel(
                zeros, zeros, float(np.sign(2 * metrics["good"] - metrics["total"]))
            )
        ratios = _log_count_ratios(examples, hash_bits, smoothing)
        sample = examples.filter(
            col("lot") / 2.0**64 + 0.5 <= max_examples / metrics["total"]
        )
        return _fit_svm(
            sample.distinct().orderBy("lot", "is_good").limit(max_examples),
            ratios,
            penalty,
        )


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus `penalty` times the total hinge loss.

    Each sparse vector is a pair of distinct indices and their values. Each step solves for one example's dual variable,
    clipped between 0 and `penalty`, and updates the weights along that example's vector.
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = np.zeros(len(vectors))
    hessian_diagonal = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(vectors)):
            (indices, values), label = vectors[i], labels[i]
            gradient = label * (values @ weights[indices] + bias) - 1
            step = (
                min(max(duals[i] - gradient / hessian_diagonal[i], 0.0), penalty)
                - duals[i]
            )
            if step:
                duals[i] += step
                weights[indices] += step * label * values
                bias += step * label
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, float(bias)


def _log_count_ratios(
    examples: DataFrame, hash_bits: int, smoothing: float
) -> np.ndarray:
    """Compute the log ratio of each n-gram's relative frequency in good texts to that in poor texts.

    Smoothing is proportional to class size. Otherwise every unseen n-gram would favour the minority class.
    """
    # Safe to collect: there is at most one row per hash value.
    ngram_counts = (
        examples.select("is_good", explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .agg(
            expr("float(count_if(is_good)) AS good"),
            expr("float(count_if(NOT is_good)) AS poor"),
        )
        .toArrow()
    )
    frequencies = np.zeros((2, 1 << hash_bits), np.float32)
    for batch in ngram_counts.to_batches():
        frequencies[:, batch["ngram"].to_numpy()] = (
            batch["good"].to_numpy(),
            batch["poor"].to_numpy(),
        )
    totals = np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    frequencies /= totals
    frequencies += smoothing / totals.min()
    return np.log(frequencies[0] / frequencies[1])


def _fit_svm(sample: DataFrame, ratios: np.ndarray, penalty: float) -> QualityModel:
    """Fit the SVM on the bounded sample in a single task, so only the model parameters are collected to the driver."""

    @releasing_memory
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, labels = [], []
        for batch in batches:
            ngram_sets = (ngrams.values.to_numpy() for ngrams in batch["ngrams"])
            vectors += [
                (ngrams, _normalised_ratios(ngrams, ratios)) for ngrams in ngram_sets
            ]
            labels += [
                1.0 if is_good else -1.0 for is_good in batch["is_good"].to_pylist()
            ]
        weights, bias = dual_coordinate_descent(
            vectors, np.array(labels), len(ratios), penalty
        )
        yield pa.record_batch({"weights": [weights.tobytes()], "bias": [bias]})

    ((weights, bias),) = (
        sample.coalesce(1)
        .mapInArrow(fit_partition, "weights binary, bias double")
        .collect()
    )
    return QualityModel(ratios, np.frombuffer(weights, np.float32), bias)


def _normalised_ratios(ngrams: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return a text's n-gram ratios, scaled to an L2 norm below 1 so that long texts don't outweigh short ones."""
    values = ratios[ngrams]
    return values / np.sqrt(1 + values @ values)


def _ngram_sets(
    batches: Iterator[pa.Array], hash_bits: int
) -> Iterator[list[np.ndarray]]:
    """Yield the distinct hashed n-grams of each text, in bounded batches."""

    @lru_cache(CHUNK_CACHE_SIZE)
    def hash_chunk_tokens(chunk: str) -> bytes:
        return array("Q", map(_hash_token, _TOKEN.findall(chunk))).tobytes()

    for texts in iter_bounded_batches(batches):
        yield [
            _hash_ngrams(token_hashes, hash_bits)
            for token_hashes in split_into_chunks(texts).encoded(
                hash_chunk_tokens, np.uint64
            )
        ]


def _hash_token(token: str) -> int:
    """Pack the token's hash into the upper 32 bits and its shape's hash into the lower 32 bits."""
    if token.isalpha():
        shape = (
            "a"
            if token.islower()
            else "Aa" if token.istitle() else "A" if token.isupper() else "aA"
        )
    else:
        shape = "0" if token.isdigit() else "a0" if token[0].isalnum() else token[:3]
    return xxh32_intdigest(token.encode()) << 32 | xxh32_intdigest(shape.encode())


def _hash_ngrams(token_hashes: np.ndarray, hash_bits: int) -> np.ndarray:
    # A token's shape includes its consecutive repeat count so far, bucketed by powers of two.
    positions = np.arange(len(token_hashes))
    run_starts = np.maximum.accumulate(
        positions * (token_hashes != np.roll(token_hashes, 1))
    )
    repeat_buckets = np.frexp(positions - run_starts)[1].astype(np.uint64)
    tokens = token_hashes >> 32
    shapes = token_hashes & 0xFFFFFFFF | repeat_buckets << 32

    hashes = []
    for symbols, max_n in ((tokens, _TOKEN_NGRAMS), (shapes, _SHAPE_NGRAMS)):
        rolling_hashes = np.zeros(len(symbols) + 1, np.uint64)
        for offset in range(max_n):
            rolling_hashes = (rolling_hashes[:-1] + symbols[offset:]) * _HASH_MULTIPLIER
            hashes.append(rolling_hashes)
    ngrams = np.sort((np.concatenate(hashes) >> (64 - hash_bits)).astype(np.int32))
    return ngrams[np.diff(ngrams, prepend=-1) != 0]
