"""Remove near-duplicate lines across a corpus, using only Spark SQL.

Lines are normalised to lower-case letters and digits, and each distinct result is a variant. Two variants match if they
are a candidate pair and have high edit similarity. The first occurrence in each connected component (group) is kept.

A variant's sketch is 64 MinHash fingerprints of its character n-grams. Two variants agree on a fingerprint with
probability equal to their Jaccard similarity, which is about 0.5 when a fifth of the words are changed. They are a
candidate pair if they agree on any of 63 blocks (LSH bands) of three fingerprints, and on enough fingerprints overall.

A pair is verified only if it could merge two groups. First, each variant is compared with a few hub variants to
pre-cluster large sets of near-duplicates. Then the closest candidate pair between any two groups is verified, followed
by their remaining pairs if it does not match. This gives the same groups as verifying every candidate pair.
"""

import math
import random
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from forumlake.llm.buckets import BUCKET_SIZE
from forumlake.llm.edits import within_edit_distance
from forumlake.llm.text import text_or_empty
from forumlake.operators.graphs import connected_components
from forumlake.operators.skew import skew_join
from forumlake.operators.unions import union_all
from forumlake.session import configured, map_concurrently
from forumlake.sizing import SHUFFLE_PARTITIONS
from forumlake.sources.scratch import ScratchSpace, materialize, shuffle_cleanup

# Maximum number of fingerprints in which a candidate pair may differ.
MAX_DISTANCE = 46
MIN_SIMILARITY = 0.8

_CONTENT_CHARS = r"\p{L}\p{N}\p{M}"
_NUM_FINGERPRINTS = 64
_MIN_HASH_COUNT = 4 * _NUM_FINGERPRINTS
# A bit plane holds one bit of every fingerprint, so whole sketches can be compared in a few bitwise operations.
_BIT_PLANE_COLUMNS = [f"plane{bit}" for bit in range(8)]
_FINGERPRINTS_PER_ROW = 4
_RANK_BITS = 56
# The rows for this many lines fit in Spark's fast aggregation hash map at a capacity of 2 ** _GROUP_BITS.
_LINES_PER_TASK = 10_000
_GROUP_BITS = 18
_BLOCK_NUMBER_BITS = 6
_FINGERPRINTS_PER_BLOCK = 3
_NUM_PERMUTATIONS = 3
_MAX_CONCURRENT_JOINS = 3
# Blocks are batched to about this many rows per join, with at least one block per batch.
_ROWS_PER_JOIN = 1_000_000
# The hash table of this many sketches takes about 24 MB.
_ROWS_PER_TABLE = 120_000
_SAMPLES_PER_FULL_BUCKET = 64
# The variant ids of a pair, greater id first.
_EDGE_COLUMNS = ["source", "target"]
_GROUP_COLUMNS = ["greater_group", "lesser_group"]
# Number of fingerprints that differ between sketches `a` and `b`.
_HAMMING_DISTANCE_SQL = (
    "bit_count("
    + " | ".join(f"(a.{plane} ^ b.{plane})" for plane in _BIT_PLANE_COLUMNS)
    + ")"
)


def dedup_lines(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's doc_id, `text` with near-duplicate lines removed, original `n_lines`, and `n_removed`.

    Lines are split on "\\n". Edit similarity is 1 - Levenshtein distance / length of the longer line. The first
    occurrence, ordered by `doc_id` (nulls first) and then by position, is kept verbatim.

    Lines without a letter or digit are always kept. A null text stays null and has no lines. Rows that share an id are
    distinguished by their text; rows equal in both are treated as one document and each get the same result.

    A line is removed only on a verified match, but false negatives are possible, mostly where dense typos leave few
    n-grams intact. The search is deterministic and tuned for a `min_similarity` of 0.8 or more.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    keyed_docs = docs.select(
        struct("doc_id", xxhash64("text").alias("digest")).alias("document"), "text"
    )
    spark = docs.sparkSession
    with shuffle_cleanup(spark), _prefer_hash_joins(spark), ScratchSpace(
        spark, "lines"
    ) as scratch:
        variants, metrics = scratch.save_and_measure(
            _distinct_variants(keyed_docs), lines=count("*")
        )
        n_partitions = max(
            SHUFFLE_PARTITIONS.of(spark), metrics["lines"] // _LINES_PER_TASK
        )
        with configured(
            spark,
            "spark.sql.codegen.aggregate.fastHashMap.capacityBit",
            str(_GROUP_BITS),
        ):
            sketches = scratch.save(
                _build_sketches(variants, min_similarity, n_partitions)
            )
        duplicates = _LineMatcher(
            variants, sketches, max_distance, min_similarity, bucket_size, scratch
        ).followers()
        retained = skew_join(
            variants.select("id", "place"), duplicates, "id", "left_anti"
        ).groupBy("place.document")
        retained = materialize(
            retained.agg(collect_list("place.number").alias("kept")), "kept_lines"
        )

    has_content = f"line RLIKE r'[{_CONTENT_CHARS}]'"
    blank_indices = f"array_compact(transform(lines, (line, number) -> if({has_content}, NULL, number)))"
    return (
        keyed_docs.join(retained, "document", "left")
        .withColumn("lines", when(isnotnull("text"), _split_lines()))
        .withColumn(
            "kept",
            expr(f"sort_array(concat(coalesce(kept, array()), {blank_indices}))"),
        )
        .selectExpr(
            "document.doc_id",
            r"array_join(transform(kept, number -> lines[number]), '\n') AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_removed",
        )
    )


def _prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins to sort-merge joins, unless a partition exceeds the advisory size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return configured(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _normalise_line(line: Column | str) -> Column:
    # Most separators are already a single space, so the regex skips those to avoid needless replacements.
    return trim(
        regexp_replace(
            lower(line), f"[^{_CONTENT_CHARS}](?:[^{_CONTENT_CHARS}]+|(?<! ))", " "
        )
    )


def _distinct_variants(docs: DataFrame) -> DataFrame:
    """Return each variant's `id`, first `place` (document, number) and `line`, deduplicated by a 128-bit hash."""
    lines = docs.select("document", posexplode(_split_lines()).alias("number", "line"))
    return (
        lines.withColumn("line", _normalise_line("line"))
        .groupBy(xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low"))
        .agg(F.min(struct("document", "number", "line")).alias("first"))
        .selectExpr("struct(first.document, first.number) AS place", "first.line")
        # Filter after the aggregation to avoid normalising every line twice.
        .filter("line <> ''")
        .withColumn("id", monotonically_increasing_id())
    )


def _build_sketches(
    variants: DataFrame, min_similarity: float, n_partitions: int
) -> DataFrame:
    """Return each variant's `id`, `length` and bit planes at every length `scale` it or a longer match could have.

    Long lines share most of their short n-grams by chance, so n grows with the scale: it is 2 from 4 characters on, 3
    from 16, 5 from 64, 6 from 256, and so on.

    Each hash contributes to only one fingerprint (Dahlgaard, Knudsen and Thorup, 2017). Short lines are hashed for
    additional rounds (`lap`) to fill the fingerprints that are still empty.
    """

    def scale_sql(length: str) -> str:
        return f"int((length(bin({length})) - 1) DIV 2)"

    scales = f"sequence({scale_sql('length(line)')}, {scale_sql(f'floor(length(line) / {min_similarity}D + 1e-9)')})"
    # A fixed-width encoding allows slicing an n-gram without scanning the preceding characters.
    padded = r"encode(concat(repeat('\n', n - 1), line, repeat('\n', n - 1)), 'UTF-32') AS padded"
    # Pack length, scale and the row's first fingerprint index into one key, which is faster to look up than three.
    packed_key = (
        "coalesce(shiftleft(bigint(length), 16) | shiftleft(scale, 8), 0) AS shape"
    )
    # One group per fingerprint would make the hash map too large for the CPU caches, so each row has several slots.
    # A rank stores its slot in its top bits. XORing those to zero sorts the slot's own ranks below all others.
    slots = range(_FINGERPRINTS_PER_ROW)
    rank = f"shiftleft(hash & {slots[-1]}, {_RANK_BITS}) | shiftleft(lap, 48) | shiftrightunsigned(hash, 16) AS rank"
    min_ranks = (
        expr(f"min(rank ^ {slot << _RANK_BITS}L) AS least{slot}") for slot in slots
    )
    ranks_or_zero = (
        f"if(least{slot} < {1 << _RANK_BITS}, least{slot}, 0) AS least{slot}"
        for slot in slots
    )

    def build_bit_plane(bit: int) -> Column:
        bits = " | ".join(
            f"shiftleft(shiftright(least{slot}, {bit}) & 1, {slot})" for slot in slots
        )
        return expr(
            f"bit_or(shiftleft({bits}, first_slot)) AS {_BIT_PLANE_COLUMNS[bit]}"
        )

    return (
        # Repartition the lines by id up front to avoid shuffling their hashes.
        variants.repartition(n_partitions, "id")
        .selectExpr(
            "id", "line", "length(line) AS length", f"explode_outer({scales}) AS scale"
        )
        .withColumn("n", expr("int(greatest(1, (3 * scale + 1) DIV 2))"))
        .selectExpr(
            "id", packed_key, "4 * n AS width", "length + n - 1 AS grams", padded
        )
        .selectExpr(
            "*", f"explode_outer(sequence(0L, {_MIN_HASH_COUNT - 1} DIV grams)) AS lap"
        )
        .selectExpr("*", "explode_outer(sequence(1, 4 * grams, 4)) AS start")
        .selectExpr(
            "id",
            "shape",
            "coalesce(lap, 0) AS lap",
            "xxhash64(substring(padded, start, width), lap) AS hash",
        )
        .selectExpr(
            "id", f"shape | hash & {_NUM_FINGERPRINTS - len(slots)} AS shape", rank
        )
        .groupBy("id", "shape")
        .agg(*min_ranks)
        .selectExpr(
            "id",
            "shiftright(shape, 8) AS shape",
            "int(shape & 255) AS first_slot",
            *ranks_or_zero,
        )
        .groupBy("id", "shape")
        .agg(*map(build_bit_plane, range(len(_BIT_PLANE_COLUMNS))))
        .selectExpr(
            "id",
            "int(shiftright(shape, 8)) AS length",
            "int(shape & 255) AS scale",
            *_BIT_PLANE_COLUMNS,
        )
    )


def _build_blocks(
    n_permutations: int, size: int = _FINGERPRINTS_PER_BLOCK
) -> dict[int, list[int]]:
    """Split `n_permutations` seeded permutations of the fingerprint indices into blocks of `size`, keyed by id."""
    blocks = []
    for seed in range(n_permutations):
        rng = random.Random(seed)
        permutation = [
            index
            for _, index in sorted(
                (rng.random(), index) for index in range(_NUM_FINGERPRINTS)
            )
        ]
        blocks += [
            permutation[start : start + size]
            for start in range(0, _NUM_FINGERPRINTS - size + 1, size)
        ]
    return dict(enumerate(blocks))


def _partition_blocks(
    blocks: Mapping[int, list[int]], n_batches: int
) -> list[dict[int, list[int]]]:
    """Split the blocks round-robin into `n_batches` batches, or fewer if there are not enough blocks."""
    items, n_batches = list(blocks.items()), min(max(1, n_batches), len(blocks))
    return [dict(items[offset::n_batches]) for offset in range(n_batches)]


def _assign_buckets(sketches: DataFrame, blocks: Mapping[int, list[int]]) -> DataFrame:
    """Explode each sketch into one row per block, with a `bucket` key shared by sketches that agree on that block.

    From high bits to low, the key packs the scale, the block's fingerprints and the block id.
    """
    index_columns = [f"place{i}" for i in range(max(map(len, blocks.values())))]
    block_structs = ", ".join(
        f"struct{(block_id, *block)}" for block_id, block in blocks.items()
    )
    bits = [
        f"shiftright({plane}, {column}) & 1"
        for column in index_columns
        for plane in _BIT_PLANE_COLUMNS
    ]
    parts = (
        f"shiftleft({part}, {shift})"
        for shift, part in enumerate([*bits, "bigint(scale)"], _BLOCK_NUMBER_BITS)
    )
    return (
        # Make the bucket non-nullable, or a join would recompute it for the null check.
        sketches.fillna(0)
        .selectExpr(
            "*",
            f"inline(array({block_structs})) AS (block, {', '.join(index_columns)})",
        )
        .selectExpr(*sketches.columns, f"block | {' | '.join(parts)} AS bucket")
    )


@dataclass(frozen=True)
class _LineMatcher:
    """Finds candidate pairs in `sketches` and verifies them against the lines in `variants`."""

    variants: DataFrame
    sketches: DataFrame
    max_distance: int
    min_similarity: float
    bucket_size: int
    scratch: ScratchSpace

    def followers(self) -> DataFrame:
        """Return the `id` of every duplicate variant, meaning all but the first occurrence in each group."""
        hub_pairs = self.scratch.save(self._with_hubs().distinct())
        verified = self._judged(hub_pairs, self._lines_of(hub_pairs))
        initial_groups = connected_components(verified.filter("is_similar")).toDF(
            "id", "group"
        )
        grouped, metrics = self.scratch.save_and_measure(
            self._grouped(initial_groups), rows=count("*")
        )
        self.scratch.keep_only(self.variants, verified, grouped)
        candidates = self._across_groups(grouped, metrics["rows"])
        candidates = self.scratch.save(
            candidates.join(
                verified.filter("NOT is_similar"), _EDGE_COLUMNS, "left_anti"
            )
        )
        self.scratch.keep_only(self.variants, candidates)
        edges = self._linked_groups(candidates)
        groups = connected_components(
            edges.union(initial_groups).toDF("source", "target")
        ).toDF("id", "group")
        members = self.scratch.save(
            skew_join(
                self.variants.select("id", "place"), groups, "id", keys_from=groups
            )
        )
        canonical_ids = members.groupBy("group").agg(min_by("id", "place").alias("id"))
        return self.scratch.save(
            members.select("id").join(canonical_ids, "id", "left_anti")
        )

    def _with_hubs(self) -> DataFrame:
        """Return candidate pairs of each variant and its hubs, the lowest ids in its buckets for double-size blocks."""
        members = _assign_buckets(
            self.sketches, _build_blocks(1, 2 * _FINGERPRINTS_PER_BLOCK)
        ).select("bucket", "scale", "id")
        hubs = members.groupBy("bucket").agg(
            F.min("id").alias("hub"), count("*").alias("size")
        )
        hubs = self.scratch.save(hubs.filter("size > 1").drop("size"))
        pairs = (
            skew_join(members, hubs, "bucket")
            .filter("id <> hub")
            .select("id", "scale", "hub")
        )
        pairs = self.scratch.save(pairs.distinct())
        left = pairs.join(self.sketches, ["id", "scale"]).select(
            "hub", struct(*self.sketches.columns).alias("a")
        )
        joined = skew_join(
            left,
            self.sketches.selectExpr("id AS hub", "struct(*) AS b"),
            "hub",
            keys_from=pairs,
        )
        return joined.filter(self._are_near()).selectExpr(
            "a.id AS source", "b.id AS target"
        )

    def _grouped(self, groups: DataFrame) -> DataFrame:
        """Add each sketch's `group` and the group's `size`, which is null for singletons."""
        sizes = self.scratch.save(groups.groupBy("group").agg(count("*").alias("size")))
        members = self.scratch.save(skew_join(groups, sizes, "group"))
        grouped = skew_join(self.sketches, members, "id", "left", keys_from=members)
        return grouped.withColumn("group", coalesce("group", "id"))

    def _across_groups(self, grouped: DataFrame, n_rows: int) -> DataFrame:
        """Return all cross-group candidate pairs: `source`, `target`, both group ids and the sketch `distance`.

        Skewed buckets are salted into tiles. Only rows outside a bucket's largest group are replicated to every tile,
        so members of that group are never compared with each other.
        """
        spark = grouped.sparkSession
        blocks = _build_blocks(_NUM_PERMUTATIONS)
        skewed_buckets, skewed_blocks, n_skewed = self._crowded(grouped, blocks)

        def join_candidates(
            left: DataFrame, right: DataFrame, join_keys: list[str], pair_filter: str
        ) -> DataFrame:
            pairs = (
                left.alias("a")
                .join(right.alias("b"), join_keys)
                .filter(self._are_near(pair_filter))
            )
            ordered = (
                f"{func}(a.{name}, b.{name})"
                for name in ("id", "group")
                for func in ("greatest", "least")
            )
            pairs = pairs.selectExpr(*ordered, _HAMMING_DISTANCE_SQL).toDF(
                *_EDGE_COLUMNS, *_GROUP_COLUMNS, "distance"
            )
            return self.scratch.save(pairs.distinct())

        def join_unskewed(batch: Mapping[int, list[int]]) -> DataFrame:
            members = _assign_buckets(grouped, batch)
            if batch.keys() & skewed_blocks.keys():
                members = skew_join(members, skewed_buckets, "bucket", "left_anti")
            # Both sides have the same rows and columns, so they reuse one shuffle. With skewed buckets removed, the
            # partition count bounds the rows per task, so they fit in a hash table and need no sorting.
            members = members.repartition(
                1 + n_rows * len(batch) // _ROWS_PER_TABLE, "bucket"
            )
            return join_candidates(
                members, members.hint("shuffle_hash"), ["bucket"], "a.group < b.group"
            )

        def join_skewed(batch: Mapping[int, list[int]]) -> DataFrame:
            with ScratchSpace(spark, "crowds") as scratch:
                members = scratch.save(
                    skew_join(_assign_buckets(grouped, batch), skewed_buckets, "bucket")
                )
                replicas = members.filter("group <> main").withColumn(
                    "tile", expr("explode(sequence(0, tiles - 1))")
                )
                salted = members.withColumn("tile", expr("pmod(hash(id), tiles)"))
                # Tiles are small but CPU-heavy. Repartition explicitly so Spark does not coalesce them into one task.
                sides = (
                    side.repartition(SHUFFLE_PARTITIONS.of(spark), "bucket", "tile")
                    for side in (replicas, salted)
                )
                return join_candidates(
                    *sides, ["bucket", "tile"], "a.group < b.group OR b.group = b.main"
                )

        # Batching the blocks bounds the size of the shuffle files. Running joins concurrently reduces idle time.
        max_rows = max(n_rows, _ROWS_PER_JOIN)
        jobs = [
            (join_skewed, batch)
            for batch in _partition_blocks(
                skewed_blocks, math.ceil(n_skewed / max_rows)
            )
        ]
        jobs += [
            (join_unskewed, batch)
            for batch in _partition_blocks(
                blocks, math.ceil(n_rows * len(blocks) / max_rows)
            )
        ]
        queues = [
            jobs[offset::_MAX_CONCURRENT_JOINS]
            for offset in range(_MAX_CONCURRENT_JOINS)
        ]
        # Disable auto-broadcast: Spark estimates from file size, which ignores the replication across tiles.
        with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            results = map_concurrently(
                spark,
                lambda queue: [run_join(batch) for run_join, batch in queue],
                queues,
            )
        pairs = union_all(
            [pairs for queue_results in results for pairs in queue_results]
        ).groupBy(*_EDGE_COLUMNS)
        return pairs.agg(
            *(F.min(name).alias(name) for name in (*_GROUP_COLUMNS, "distance"))
        )

    def _crowded(
        self, grouped: DataFrame, blocks: Mapping[int, list[int]]
    ) -> tuple[DataFrame, dict[int, list[int]], int]:
        """Return the skewed buckets (`bucket`, `tiles`, `main` group), their blocks and their estimated row count.

        Sampling affects only how the work is partitioned, not which pairs are found.
        """
        step = max(1, self.bucket_size // _SAMPLES_PER_FULL_BUCKET)
        sampled = _assign_buckets(
            grouped.filter(f"pmod(xxhash64(id), {step}) = 0"), blocks
        )
        n_tiles = ceil(count("*") * step / self.bucket_size).cast("int").alias("tiles")
        buckets = sampled.groupBy("bucket").agg(
            n_tiles, max_by("group", "size").alias("main")
        )
        bitmask = expr(
            f"coalesce(bit_or(shiftleft(1L, int(bucket % {1 << _BLOCK_NUMBER_BITS}))), 0)"
        )
        skewed, metrics = self.scratch.save_and_measure(
            buckets.filter("tiles > 1"), flags=bitmask, tiles=F.sum("tiles")
        )
        skewed_blocks = {
            block_id: block
            for block_id, block in blocks.items()
            if metrics["flags"] >> block_id & 1
        }
        return skewed, skewed_blocks, (metrics["tiles"] or 0) * self.bucket_size

    def _linked_groups(self, candidates: DataFrame) -> DataFrame:
        """Return the group pairs that have a match. One is enough, so the closest candidate pair is verified first."""
        lines = self._lines_of(candidates)
        groups = struct(*_GROUP_COLUMNS).alias("groups")
        best_pair = F.min(struct("distance", *_EDGE_COLUMNS)).alias("pair")
        nearest = candidates.groupBy(*_GROUP_COLUMNS).agg(
            best_pair, (count("*") > 1).alias("has_others")
        )
        nearest = self.scratch.save(
            nearest.select(*_GROUP_COLUMNS, "pair.source", "pair.target", "has_others")
        )
        first_pass = self._judged(nearest, lines)
        failed = first_pass.filter("has_others AND NOT is_similar").select(
            groups, struct(*_EDGE_COLUMNS).alias("tried")
        )
        remaining = skew_join(
            candidates.select(groups, *_EDGE_COLUMNS),
            self.scratch.save(failed),
            "groups",
        )
        remaining = remaining.filter(struct(*_EDGE_COLUMNS) != col("tried")).select(
            "groups.*", *_EDGE_COLUMNS
        )
        second_pass = self._judged(self.scratch.save(remaining), lines)
        return (
            first_pass.drop("has_others")
            .union(second_pass)
            .filter("is_similar")
            .select(*_GROUP_COLUMNS)
        )

    def _lines_of(self, pairs: DataFrame) -> DataFrame:
        """Return the `id` and `line` of every variant referenced in `pairs`."""
        ids = self.scratch.save(
            pairs.select(explode(array(*_EDGE_COLUMNS)).alias("id")).distinct()
        )
        return self.scratch.save(
            skew_join(
                self.variants.select("id", "line"),
                ids,
                "id",
                "left_semi",
                keys_from=ids,
            )
        )

    def _judged(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        """Add `is_similar` to `pairs`, true if the `source` and `target` lines meet the edit similarity threshold."""
        joined = skew_join(pairs, lines.toDF("source", "line"), "source")
        joined = skew_join(
            joined, lines.toDF("target", "other_line"), "target", keys_from=pairs
        )
        # Repartition explicitly: Spark sizes tasks by bytes, which understates the CPU cost of the comparisons.
        joined = joined.repartition(
            SHUFFLE_PARTITIONS.of(pairs.sparkSession), *_EDGE_COLUMNS
        )
        line, other = col("line"), col("other_line")
        max_edits = floor(
            (1 - self.min_similarity) * greatest(F.length(line), F.length(other)) + 1e-9
        ).cast("int")
        return self.scratch.save(
            joined.select(
                *pairs.columns,
                within_edit_distance(line, other, max_edits).alias("is_similar"),
            )
        )

    def _are_near(self, pair_filter: str = "true") -> Column:
        """Check that sketches `a` and `b` are within `max_distance` and that their line lengths allow a match.

        Pairs must also satisfy `pair_filter`. The bit planes are read last, since most pairs fail an earlier check.
        """
        length_filter = f"least(a.length, b.length) >= {self.min_similarity}D * greatest(a.length, b.length) - 1e-6"
        return expr(
            f"if(({pair_filter}) AND {length_filter}, {_HAMMING_DISTANCE_SQL} <= {self.max_distance}, false)"
        )
