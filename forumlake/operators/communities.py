"""Modularity-based community detection, with Louvain node moves and community merges implemented as joins.

A node's `degree` is the sum of its edge weights, and the `volume` of a community or graph is the sum of its degrees.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from forumlake.operators.graphs import symmetrise_edges, connected_components
from forumlake.operators.skew import hot_keys, salted_join, skew_join
from forumlake.sources.scratch import IterationScratchSpace

TOLERANCE = 0.0009
_MAX_ITERATIONS = 1000
_GATHERING_PASSES = 2


def modularity_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Detect communities in undirected `edges` (source, target, weight; one row per pair).

    Returns (node, degree, community). Every community is connected, has at least two nodes and is labelled with its
    minimum node id. No single node move or merge of two communities would raise modularity by more than `tolerance`.

    Each iteration applies a batch of changes. These can conflict, so a batch that gains too little is discarded in
    favour of the single best change, which is guaranteed to improve modularity.
    """
    with IterationScratchSpace(symmetrise_edges(edges), "communities") as scratch:
        graph = _Graph(scratch)
        if not graph.volume:
            return scratch.finish(graph.singletons)
        current = graph.assess(graph.singletons)
        for iteration in range(_MAX_ITERATIONS):
            scratch.keep_only(scratch.input, current.nodes)
            if current.best_gain > tolerance or current.open_gain > 100 * tolerance:
                candidate = graph.assess(current.many_changes(iteration))
                if candidate.modularity > current.modularity + tolerance:
                    current = candidate
                    continue
            if current.best_gain > tolerance:
                current = graph.assess(current.best_change())
                continue
            current = graph.assess(graph.connected_parts(current))
            if current.best_gain <= tolerance:
                return scratch.finish(
                    current.nodes.select("node", "degree", "community")
                )
    raise RuntimeError(f"Communities did not settle in {_MAX_ITERATIONS} passes")


@dataclass(frozen=True)
class _CommunityAssignment:
    """An assignment of nodes to communities, with its modularity and candidate improvements.

    `nodes` holds each node's `community`, its intra-community edge weight (`inside`), its best `move` and its
    community's best `merger`. Both structs hold the target community (`other`), whether that has a larger volume
    (`heavier`, with ties broken by id), and the modularity `gain`.
    """

    nodes: DataFrame
    modularity: float
    best_gain: float
    move_gains: float
    merge_gains: float

    @property
    def open_gain(self) -> float:
        """Estimated total gain of all improving changes. In a large graph, even tiny gains can add up to a lot."""
        return max(self.move_gains, self.merge_gains)

    def many_changes(self, iteration: int) -> DataFrame:
        """Apply most of the improving moves, or most of the improving merges, in one batch.

        Moving only to higher-volume communities, or skipping some nodes, keeps neighbours from swapping communities.
        """
        if iteration < _GATHERING_PASSES:
            return _reassign_communities(
                self.nodes, "move.gain > 0 AND move.heavier", "move"
            )
        if self.move_gains > self.merge_gains:
            return _reassign_communities(
                self.nodes,
                f"move.gain > 0 AND pmod(xxhash64({iteration}, node), 5) > 0",
                "move",
            )
        should_merge = "merger.gain > 0 AND merger.heavier"
        merge_sources = (
            self.nodes.filter(should_merge)
            .selectExpr("community AS partner", "true AS leaves")
            .distinct()
        )
        nodes = skew_join(
            self.nodes.withColumn("partner", col("merger.other")),
            merge_sources,
            "partner",
            "left",
        )
        return _reassign_communities(
            nodes, f"{should_merge} AND leaves IS NULL", "merger"
        )

    def best_change(self) -> DataFrame:
        """Apply only the move or merge with the highest modularity gain."""
        best = self.nodes.orderBy(
            greatest("move.gain", "merger.gain").desc(), "node"
        ).first()
        is_move = best.move is not None and best.move.gain >= self.best_gain
        chosen = (
            col("node") == best.node if is_move else col("community") == best.community
        )
        return _reassign_communities(
            self.nodes.withColumn("chosen", chosen),
            "chosen",
            "move" if is_move else "merger",
        )


def _reassign_communities(
    nodes: DataFrame, condition: str, change_col: str
) -> DataFrame:
    return nodes.selectExpr(
        "node", "degree", f"if({condition}, {change_col}.other, community) AS community"
    )


class _Graph:
    """A materialized, symmetric edge list used to evaluate community assignments."""

    def __init__(self, scratch: IterationScratchSpace):
        self._loop = scratch
        self._edges = scratch.input
        self._hubs = hot_keys(self._edges, "source")
        degrees = self._edges.groupBy(expr("source AS node")).agg(
            F.sum("weight").alias("degree")
        )
        self.singletons, metrics = scratch.save_and_measure(
            degrees.withColumn("community", col("node")), volume=F.sum("degree")
        )
        self.volume = metrics["volume"]

    def assess(self, members: DataFrame) -> _CommunityAssignment:
        """Compute modularity and the best moves and merges for `members` (node, degree, community)."""
        hot_communities = hot_keys(members, "community")
        volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
        weights = self._ties(
            salted_join(members, volumes, "community", hot_communities)
        )
        nodes, metrics = self._loop.save_and_measure(
            salted_join(
                self._best_moves(weights),
                self._best_mergers(weights),
                "community",
                hot_communities,
                "left",
            ),
            modularity=expr(f"sum({self._surplus('inside', 'degree', 'volume')})"),
            best_gain=expr("max(greatest(move.gain, merger.gain, 0))"),
            move_gains=expr("sum(greatest(move.gain, 0))"),
            merge_gains=expr("sum(greatest(merger.gain, 0) * degree / volume) / 2"),
        )
        return _CommunityAssignment(nodes, **metrics)

    def connected_parts(self, assignment: _CommunityAssignment) -> DataFrame:
        """Split communities into connected components. A node with no intra-community edge takes its best move."""
        sources = assignment.nodes.selectExpr(
            "node AS source", "if(inside > 0, community, move.other) AS wanted"
        )
        targets = assignment.nodes.selectExpr("node AS target", "community AS found")
        labelled = salted_join(
            salted_join(self._edges, sources, "source", self._hubs),
            targets,
            "target",
            self._hubs,
        )
        components = connected_components(labelled.filter("wanted = found")).toDF(
            "node", "community"
        )
        return self._loop.save(
            assignment.nodes.select("node", "degree").join(components, "node")
        )

    def _surplus(self, weight: str, left_volume: str, right_volume: str) -> str:
        """Build SQL for a modularity term: (`weight` - expected weight given the two volumes) / graph volume."""
        return f"(({weight}) - ({left_volume}) / {self.volume}D * ({right_volume})) / {self.volume}D"

    def _ties(self, members: DataFrame) -> DataFrame:
        """Sum the edge `weight` from each node to every adjacent community (`other`), including its own."""
        neighbours = members.selectExpr(
            "node AS target", "community AS other", "volume AS other_volume"
        )
        weights = (
            salted_join(self._edges, neighbours, "target", self._hubs)
            .groupBy(expr("source AS node"), "other", "other_volume")
            .agg(F.sum("weight").alias("weight"))
        )
        heavier_expr = "(other_volume, other) > (volume, community) AS heavier"
        return salted_join(weights, members, "node", self._hubs).selectExpr(
            "*", heavier_expr
        )

    def _best_moves(self, weights: DataFrame) -> DataFrame:
        affinity = self._surplus("weight", "degree", "other_volume")
        gain = (
            f"2 * (best.pull - {self._surplus('inside', 'degree', 'volume - degree')})"
        )
        return (
            weights.groupBy("node", "degree", "community", "volume")
            .agg(
                expr("sum(if(other = community, weight, 0)) AS inside"),
                expr(
                    f"max(struct({affinity} AS pull, other, heavier)) FILTER (WHERE other <> community) AS best"
                ),
            )
            .withColumn(
                "move",
                expr(
                    f"if(best IS NULL, NULL, struct({gain} AS gain, best.other, best.heavier))"
                ),
            )
            .drop("best")
        )

    def _best_mergers(self, weights: DataFrame) -> DataFrame:
        gain = f"2 * {self._surplus('weight', 'volume', 'other_volume')}"
        return (
            weights.groupBy("community", "volume", "other", "other_volume", "heavier")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("community")
            .agg(
                expr(
                    f"max(struct({gain} AS gain, other, heavier)) FILTER (WHERE other <> community) AS merger"
                )
            )
        )
