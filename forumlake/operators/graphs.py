"""Reachability on edge lists with `source` and `target` columns, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, count, expr, struct

from forumlake.operators.skew import skew_join
from forumlake.operators.unions import union_all
from forumlake.sources.scratch import IterationScratchSpace, ScratchSpace, materialize


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan, preserving other columns."""
    both_directions = "stack(2, source, target, target, source) AS (source, target)"
    return edges.selectExpr(both_directions, *edges.drop("source", "target").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another with the minimum node id of its `component`, ignoring direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels every node with the member of
    its neighbourhood that has the lowest hash and drops the resulting self-loops. The graph shrinks by a constant
    factor each time, whether it is a chain or a star, so the total cost is a small multiple of the first iteration's.
    """
    with ScratchSpace(edges.sparkSession, "components") as scratch:
        remaining = _simplify_edges(symmetrise_edges(edges.select("source", "target")))
        remaining, metrics = scratch.save_and_measure(remaining, edges=count("*"))
        if not metrics["edges"]:
            return materialize(remaining.toDF("node", "component"), "components")
        label_mappings = []
        while metrics["edges"]:
            representatives = scratch.save(
                _choose_representatives(remaining, seed=len(label_mappings))
            )
            label_mappings.append(representatives)
            # Relabel one endpoint, reverse the edge, then relabel the other. Both endpoints have the same hot keys.
            relabelled = remaining
            for _ in range(2):
                relabelled = skew_join(
                    relabelled, representatives, "source", keys_from=remaining
                )
                relabelled = relabelled.selectExpr(
                    "target AS source", "leader AS target"
                )
            remaining, metrics = scratch.save_and_measure(
                _simplify_edges(relabelled), edges=count("*")
            )
            scratch.keep_only(remaining, *label_mappings)

        # Compose the label mappings in reverse order to find each node's root.
        roots = label_mappings.pop().toDF("leader", "root")
        for representatives in reversed(label_mappings):
            joined = skew_join(representatives, roots, "leader", "left")
            roots = scratch.save(
                joined.select("source", coalesce("root", "leader")).toDF(
                    "leader", "root"
                )
            )
        members = roots.toDF("node", "root")
        component_ids = members.groupBy("root").agg(F.min("node").alias("component"))
        return materialize(
            skew_join(members, component_ids, "root").select("node", "component"),
            "components",
        )


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve pointers (at most one per `source`) to their terminal nodes, returning (source, target, chain_end, hops).

    Uses pointer jumping: each iteration doubles the distance covered by an unresolved chain. Every finite chain has a
    suffix that the next iteration resolves, so if an iteration resolves nothing, the remaining chains lead into cycles;
    their `chain_end` and `hops` are null.
    """
    first_hops = pointers.selectExpr(
        "source", "target", "target AS reached", "1L AS hops", "false AS done"
    )
    with IterationScratchSpace(first_hops, "chains") as scratch:
        unresolved, resolved_dfs = scratch.input, []
        while True:
            all_chains = union_all([unresolved, *resolved_dfs])
            next_hops = all_chains.select(
                "source", struct("reached", "hops", "done")
            ).toDF("reached", "onward")
            advanced = skew_join(unresolved, next_hops, "reached", "left").selectExpr(
                "source",
                "target",
                "coalesce(onward.reached, reached) AS reached",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.done, true) AS done",
            )
            chains, metrics = scratch.save_and_measure(
                advanced, some=bool_or("done"), every=bool_and("done")
            )
            resolved_dfs.append(chains.filter("done"))
            unresolved = chains.filter("NOT done")
            if metrics["every"] or not metrics["some"]:
                resolved = union_all(resolved_dfs).selectExpr(
                    "source", "target", "reached AS chain_end", "hops"
                )
                return scratch.finish(
                    union_all([resolved, unresolved.select("source", "target")])
                )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("source <> target").distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_neighbour = expr(f"min_by(target, xxhash64({seed}, target)) AS lowest")
    representative = f"if(xxhash64({seed}, lowest) < xxhash64({seed}, source), lowest, source) AS leader"
    return (
        edges.groupBy("source")
        .agg(min_hash_neighbour)
        .selectExpr("source", representative)
    )
