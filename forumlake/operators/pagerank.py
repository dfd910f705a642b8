"""Weighted PageRank with a guaranteed relative error bound for every node.

A node's score is 1 plus its inflow, the sum of the damped contributions from the nodes that link to it. Ranks are these
scores normalised to sum to 1: uniformly redistributing the scores of dangling nodes only changes the scale.

Only intermediate nodes, which have both incoming and outgoing edges, propagate inflow, so only they are iterated on. If
a run of iterations changes no inflow by more than t, every score has a relative error of at most t.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from forumlake.operators.skew import hot_keys, salted_join, skew_join
from forumlake.sources.scratch import IterationScratchSpace, ScratchSpace, materialize

DAMPING = 0.85
TOLERANCE = 1e-9
_ITERATIONS_PER_PASS = 6
_ACCELERATION_HISTORY_SIZE = 6
_MAX_PASSES = 500


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute PageRank over `edges` (source, target, weight).

    Returns (node, in_weight, out_weight, rank). Ranks sum to 1.
    """
    with ScratchSpace(edges.sparkSession, "pagerank") as scratch:
        edges = scratch.save(edges)
        nodes = scratch.save(
            edges.selectExpr(
                "stack(2, source, 0L, weight, target, weight, 0L) AS (node, in_weight, out_weight)"
            )
            .groupBy("node")
            .agg(
                F.sum("in_weight").alias("in_weight"),
                F.sum("out_weight").alias("out_weight"),
            )
        )
        links = scratch.save(
            skew_join(
                edges, nodes.withColumnRenamed("node", "source"), "source"
            ).select(
                "source",
                "target",
                (col("weight") / col("out_weight") * damping).alias("share"),
                (col("in_weight") > 0).alias("from_relay"),
            )
        )
        intermediate_inflows = _solve_intermediate_inflows(
            _build_intermediate_edges(links, nodes), tolerance
        )
        inflows = (
            skew_join(links, intermediate_inflows, "source", "left")
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("share") * (1 + zeroifnull("inflow"))).alias("inflow"))
        )
        scores = materialize(nodes.join(inflows, "node", "left"), "pagerank")
    score = 1 + zeroifnull("inflow")
    return scores.withColumn("rank", score / scores.agg(F.sum(score)).scalar()).drop(
        "inflow"
    )


def _build_intermediate_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build edges that each contribute `fixed` + `share` * the source's inflow to an intermediate node's inflow."""
    intermediate_nodes = nodes.filter("in_weight > 0 AND out_weight > 0").selectExpr(
        "node AS target"
    )
    fixed = (
        links.groupBy("target")
        .agg(F.sum("share").alias("fixed"))
        .join(intermediate_nodes, "target", "left_semi")
    )
    intermediate_edges = skew_join(
        links.filter("from_relay"), intermediate_nodes, "target", "left_semi"
    )
    return intermediate_edges.selectExpr(
        "source", "target", "share", "0D AS fixed"
    ).unionByName(
        fixed.selectExpr("target AS source", "target", "0D AS share", "fixed")
    )


def _solve_intermediate_inflows(
    intermediate_edges: DataFrame, tolerance: float
) -> DataFrame:
    """Solve iteratively for each intermediate node's inflow, returning (source, inflow).

    Plain fixed-point iteration needs about 140 iterations whenever two nodes link only to each other. Starting each
    pass from the best linear combination of recent results (Anderson acceleration) needs fewer than half as many.
    """
    with IterationScratchSpace(intermediate_edges, "pagerank") as scratch:
        links = scratch.input
        hot_sources = hot_keys(scratch.input, "source")
        state = links.filter("fixed > 0").selectExpr(
            "source", "fixed AS start", "array() AS past"
        )
        for pass_number in range(1, _MAX_PASSES):
            inflows = state.selectExpr("source", "start AS inflow")
            for _ in range(_ITERATIONS_PER_PASS):
                inflows = (
                    salted_join(
                        links, inflows.hint("shuffle_hash"), "source", hot_sources
                    )
                    .groupBy(expr("target AS source"))
                    .agg(expr("sum(fixed + share * inflow) AS inflow"))
                )
            history_size = min(pass_number, _ACCELERATION_HISTORY_SIZE)
            history = f"slice(array(struct(inflow, inflow - start AS change)) || past, 1, {_ACCELERATION_HISTORY_SIZE}) AS past"
            state, metrics = scratch.save_and_measure(
                state.join(inflows.hint("shuffle_hash"), "source").selectExpr(
                    "source", history
                ),
                largest_change=expr("coalesce(max(abs(past[0].change)), 0)"),
                products=_residual_inner_products(history_size),
            )
            scratch.keep_only(links, state)
            if metrics["largest_change"] <= tolerance:
                return scratch.finish(
                    state.selectExpr("source", "past[0].inflow AS inflow")
                )
            state = state.withColumn(
                "start",
                _extrapolate_inflow(
                    np.reshape(metrics["products"], (history_size, history_size))
                ),
            )
    raise RuntimeError(f"PageRank did not settle in {_MAX_PASSES} passes")


def _residual_inner_products(history_size: int) -> Column:
    """Aggregate the Gram matrix of recent residuals in row-major order, weighting each node by 1 / score."""
    products = (
        f"sum(past[{row}].change * past[{column}].change / (1 + abs(past[0].inflow)))"
        for row in range(history_size)
        for column in range(history_size)
    )
    return expr(f"array({', '.join(products)})")


def _extrapolate_inflow(gram_matrix: np.ndarray) -> Column:
    """Return the weighted mean of recent inflows, using the weights that minimise the combined residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    weights = (
        np.linalg.solve(
            gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms)), 1 / norms
        )
        / norms
    )
    weights /= weights.sum()
    return expr(
        " + ".join(
            f"{weight!r}D * past[{index}].inflow"
            for index, weight in enumerate(weights.tolist())
        )
    )
