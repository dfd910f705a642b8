"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998), using only Spark SQL.

At a sampling rate of 1.4, every document in a source is included once, and a second time with probability 0.4. Rounding
independently would miss the target by about the square root of the source's size. Instead, undecided documents are
rounded in pairs: expected word count is transferred at random between the two until one is definitely selected or
rejected. This preserves their total and each one's inclusion probability. The document left undecided is paired with
the next, first within small groups and then up a reduction tree, so no task holds more than one group of a source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
)

from forumlake.llm.text import WORD_PATTERN, text_or_empty
from forumlake.operators.skew import skew_join
from forumlake.operators.timelines import Timeline
from forumlake.operators.unions import union_all
from forumlake.sources.scratch import ScratchSpace, materialize

MAX_COPIES = 3
FAN_IN = 64


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources in code point order and null last."""
    sources = docs.select("source").distinct()
    ordered = sources.selectExpr(
        "source",
        "0 AS list",
        "source IS NULL AS is_last",
        "coalesce(source, '') AS name",
    )
    ordered = materialize(ordered, "sources")
    numbered = Timeline.of(ordered, "list", "is_last", "name").with_position(
        ordered, "position"
    )
    weight = lit([float(weight) for weight in cycle])[
        expr(f"int((position - 1) % {len(cycle)})")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each row's sampling plan: doc_id, source, `size` in words, source_size, the source's `target`, copies.

    A budget of `share` times the total word count is allocated by `weights` (source, weight). Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed. A source's last undecided document is rounded
    to the nearest whole copy, so the sampled word count misses the target by at most half of that document. The plan
    is deterministic for a given `seed`, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight, and texts that are null or have no words,
    are never sampled. Rows with the same id, source and size are sampled as a unit and get the same number of copies.
    """
    plan = _build_plan(docs, weights, share, max_copies, seed, fan_in)
    rows = plan.withColumn("repeat", explode(sequence(lit(1), "n_rows")))
    return rows.select("unit.*", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`, preserving all columns."""
    plan = (
        _build_plan(docs, weights, share, max_copies, seed, FAN_IN)
        .filter("copies > 0")
        .select("unit", "copies")
    )
    rows = docs.select(_row_key(), struct("*").alias("row")).join(plan, "unit")
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _row_key() -> Column:
    """Build a row's composite key. Using a struct makes equality null-safe for its fields."""
    return struct(
        "doc_id",
        "source",
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
    ).alias("unit")


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A group must hold at least two documents")
    scratch = ScratchSpace(docs.sparkSession, "mix")
    source_key = struct("unit.source").alias("source_key")
    units = scratch.save(
        docs.select(_row_key()).groupBy("unit").agg(count("*").alias("n_rows"))
    )
    source_sizes = units.groupBy(source_key).agg(
        expr("sum(unit.size * n_rows) AS source_size"),
        ceil(count("*") / fan_in).alias("leaves"),
    )
    # Cast the weights to decimal so their sum does not depend on row order.
    weight = expr("greatest(CAST(weight AS decimal(27, 12)), 0)")
    source_weights = weights.groupBy(struct("source").alias("source_key")).agg(
        F.sum(weight).alias("weight")
    )
    sources, metrics = scratch.save_and_measure(
        source_sizes.join(source_weights, "source_key", "left").withColumn(
            "weight", weight
        ),
        leaves=F.max("leaves"),
        words=F.sum("source_size"),
    )
    sources = sources.withColumn("capacity", max_copies * col("source_size"))
    sources = _with_targets(sources, share * (metrics["words"] or 0))

    # `worth` is the word count of one extra copy, and `stake` is that count times its inclusion probability.
    candidates = skew_join(
        units.select("*", source_key), sources, "source_key"
    ).selectExpr(
        "source_key",
        f"pmod(xxhash64({seed}, unit), leaves) AS node",
        "struct(unit, n_rows, source_size, target, int(floor(rate)) AS copies) AS document",
        "double(unit.size * n_rows) AS worth",
        "unit.size * n_rows * (rate - floor(rate)) AS stake",
    )
    decisions, n_nodes = [], metrics["leaves"] or 1
    while True:
        groups = scratch.save(
            _sample_within_nodes(candidates, f"{seed}, {len(decisions)}")
        )
        decisions.append(groups.selectExpr("inline(decided)"))
        candidates = groups.selectExpr(
            "source_key", f"node DIV {fan_in} AS node", "undecided.*"
        )
        if n_nodes == 1:
            break
        n_nodes = -(-n_nodes // fan_in)
    decisions.append(candidates.selectExpr("document", "2 * stake > worth AS wins"))
    copies = expr("if(unit.size = 0, 0, copies + int(wins))")
    return (
        union_all(decisions)
        .select("document.*", "wins")
        .withColumn("copies", copies)
        .drop("wins")
    )


def _with_targets(sources: DataFrame, word_budget: float) -> DataFrame:
    """Allocate `word_budget` by weight, redistributing any excess over capacity. Add `target` and sampling `rate`."""
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = f"weight > 0 AND capacity <= {scale!r}D * weight"
        n_capped, capped_words, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(if({is_capped}, capacity, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        scale = max(scale, (word_budget - capped_words) / float(uncapped_weight))
        prev_n_capped = n_capped
    targets = sources.withColumn(
        "target", expr(f"least(capacity, {scale!r}D * weight)")
    )
    return targets.withColumn(
        "rate", expr("coalesce(try_divide(target, source_size), 0)")
    )


def _sample_within_nodes(candidates: DataFrame, seeds: str) -> DataFrame:
    """Reduce each tree node's candidates to one `undecided` candidate and an array of `decided` (document, wins)."""
    entry = f"struct(xxhash64({seeds}, document.unit) AS lot, struct(document, worth, stake) AS contender)"
    nodes = candidates.groupBy("source_key", "node").agg(
        expr(f"sort_array(collect_list({entry})) AS queue")
    )

    # The accumulator holds the undecided candidate's index and expected word count, plus the indices selected so far.
    initial = expr(
        "struct(0 AS place, queue[0].contender.stake AS stake, CAST(array() AS array<int>) AS winners)"
    )
    remaining_indices = expr("slice(sequence(0, size(queue) - 1), 2, size(queue))")
    outcome = (
        "struct(entry.contender.document, array_contains(last.winners, i) AS wins)"
    )
    return nodes.withColumn(
        "last", aggregate(remaining_indices, initial, _pivotal_sampling_step)
    ).selectExpr(
        "source_key",
        "node",
        f"filter(transform(queue, (entry, i) -> {outcome}), (outcome, i) -> i <> last.place) AS decided",
        "struct(queue[last.place].contender.document AS document, queue[last.place].contender.worth AS worth,"
        " last.stake) AS undecided",
    )


def _pivotal_sampling_step(state: Column, place: Column) -> Column:
    """Run one pivotal sampling step on the undecided candidate and the candidate at index `place`.

    A randomly chosen winner receives their combined expected word count, capped at its own size. If it reaches the cap,
    it is selected and the loser keeps the remainder. Otherwise the loser is rejected and the winner stays undecided.
    """
    queue = col("queue")
    current = queue[state.place].contender
    incoming = queue[place].contender
    total = state.stake + incoming.stake
    upper = least(current.worth, total)
    lower = greatest(total - incoming.worth, lit(0.0))
    # The high bits of the hash determined the queue order, so use the low bits for the random draw.
    uniform = pmod(queue[place].lot, lit(2**32)) / 2**32
    current_wins = uniform * (upper - lower) < state.stake - lower
    winner = when(current_wins, state.place).otherwise(place)
    loser = when(current_wins, place).otherwise(state.place)
    winner_size = queue[winner].contender.worth

    def build_state(
        undecided: Column, expected_words: Column, selected: Column
    ) -> Column:
        return struct(
            undecided.alias("place"),
            expected_words.alias("stake"),
            selected.alias("winners"),
        )

    state_if_selected = build_state(
        loser, total - winner_size, array_append(state.winners, winner)
    )
    return when(total >= winner_size, state_if_selected).otherwise(
        build_state(winner, total, state.winners)
    )
