"""Check exactly whether two texts are within an edit distance, usually avoiding the quadratic cost of Levenshtein.

Both texts are split into segments at anchors, which are short substrings they have in common. Editing segment by
segment is one way to transform one text into the other, so its cost is an upper bound on the distance wherever the
splits fall. A region where the texts are unrelated gives a lower bound. The full comparison runs only if the bounds are
inconclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    contains,
    expr,
    floor,
    greatest,
    levenshtein,
    lit,
    reverse,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from forumlake.llm.text import bind_once

# Up to this length, segmenting a text costs more than it saves.
_SHORT_TEXT = 128
# From this length, a second alignment is cheap relative to the full comparison. From twice this length, so is a third.
_LONG_TEXT = 1024
_MIN_SEGMENT_LENGTH = 32
_ANCHOR_LENGTH = 12
# Relative offsets within a prefix or suffix at which anchors are sampled and searched for in the other text's.
_PROBE_OFFSETS = (0, 0.125, 0.25, 0.375)


def within_edit_distance(text: Column, other: Column, max_distance: Column) -> Column:
    """Return whether the Levenshtein distance between two non-null texts is at most the integer `max_distance`."""

    def check_segments(segments: Column, limit: Column) -> Column:
        proportional_segments = bind_once(
            text, other, then=lambda a, b: _align_segments(a, b, in_step=True)
        )
        drift_segments = bind_once(
            text, other, then=lambda a, b: _align_segments(a, b, drifting=True)
        )
        return coalesce(
            _check_distance_bounds(segments, limit),
            when(
                F.length(text) >= _LONG_TEXT,
                _check_distance_bounds(proportional_segments, limit),
            ),
            when(
                F.length(text) >= 2 * _LONG_TEXT,
                _check_distance_bounds(drift_segments, limit),
            ),
            _trim_common_segments(
                segments, then=lambda a, b: _bounded_levenshtein(a, b, limit)
            )
            >= 0,
        )

    direct_check = call_function("levenshtein", text, other, max_distance) >= 0
    segment_check = bind_once(
        text,
        other,
        then=lambda a, b: bind_once(
            _align_segments(a, b), max_distance, then=check_segments
        ),
    )
    pruned_check = when(
        _prefix_or_suffix_exceeds_limit(text, other, max_distance), False
    ).otherwise(segment_check)
    return when(F.length(text) <= _SHORT_TEXT, direct_check).otherwise(pruned_check)


def _prefix_or_suffix_exceeds_limit(
    text: Column, other: Column, limit: Column
) -> Column:
    """Return whether the prefixes or suffixes alone prove that two texts are more than `limit` edits apart.

    Trimming the same number of characters from the same end of both texts never increases their distance (Ukkonen,
    1985). Unrelated text needs edits for over two thirds of its length, so keeping 1.5 times the limit is enough.
    """

    def exceeds_limit(left: Column, right: Column) -> Column:
        # Substrings that share an anchor are rarely different enough to justify computing the distance.
        starts = (
            (F.length(left) * fraction).cast("int") + 1 for fraction in _PROBE_OFFSETS
        )
        anchor_hits = array(
            *(
                contains(right, F.substring(left, start, _ANCHOR_LENGTH))
                for start in starts
            )
        )
        return when(array_contains(anchor_hits, True), False).otherwise(
            levenshtein(left, right) > limit
        )

    def check_prefix(left: Column, right: Column) -> Column:
        trim_length = greatest(F.length(left), F.length(right)) - floor(1.5 * limit) - 1
        prefixes = (
            F.left(side, (F.length(side) - trim_length).cast("int"))
            for side in (left, right)
        )
        return when(
            trim_length > limit, bind_once(*prefixes, then=exceeds_limit)
        ).otherwise(False)

    return bind_once(text, other, then=check_prefix) | bind_once(
        reverse(text), reverse(other), then=check_prefix
    )


def _bounded_levenshtein(text: Column, other: Column, limit: Column) -> Column:
    """Return the Levenshtein distance, or -1 if it exceeds `limit`.

    The threshold is omitted when it cannot be exceeded, because Spark is then faster without it.
    """
    always_within_limit = greatest(F.length(text), F.length(other)) <= limit
    return when(always_within_limit, levenshtein(text, other)).otherwise(
        call_function("levenshtein", text, other, limit)
    )


def _check_distance_bounds(segments: Column, limit: Column) -> Column:
    """Return whether the texts aligned in `segments` are within `limit` edits, or null if the bounds are inconclusive.

    By the triangle inequality, their distance differs from that of the largest changed segment by at most the total
    cost of the remaining segments.
    """

    def with_size(segment: Column) -> Column:
        size = greatest(F.length(segment.own), F.length(segment.other))
        return struct(
            size.alias("size"), segment.own.alias("own"), segment.other.alias("other")
        )

    def check_edit_cost(largest: Column, remaining: Column) -> Column:
        cost_cutoff = greatest(limit, largest["size"] - limit)

        def add_segment_cost(acc: Column, segment: Column) -> Column:
            distance = _bounded_levenshtein(
                segment.own, segment.other, cost_cutoff - acc
            )
            cost = bind_once(
                distance,
                segment["size"],
                then=lambda dist, size: when(dist >= 0, dist).otherwise(size),
            )
            return when(acc <= cost_cutoff, acc + cost).otherwise(acc)

        def check_largest_segment(rest_cost: Column) -> Column:
            def check_cost(cost: Column, budget: Column) -> Column:
                return when(cost < 0, False).when(cost <= budget, True)

            result = bind_once(
                _bounded_levenshtein(largest.own, largest.other, limit + rest_cost),
                limit - rest_cost,
                then=check_cost,
            )
            return when(rest_cost + largest["size"] <= limit, True).when(
                rest_cost <= cost_cutoff, result
            )

        return aggregate(remaining, lit(0), add_segment_cost, check_largest_segment)

    def check_changed_segments(changed: Column, max_distance: Column) -> Column:
        replacement_cost = aggregate(
            changed, lit(0), lambda acc, segment: acc + segment["size"]
        )
        edit_check = bind_once(
            changed[0], F.slice(changed, 2, F.size(changed)), then=check_edit_cost
        )
        return when(replacement_cost <= max_distance, True).otherwise(edit_check)

    changed = transform(
        F.filter(segments, lambda segment: segment.own != segment.other), with_size
    )
    return bind_once(sort_array(changed, asc=False), limit, then=check_changed_segments)


def _align_segments(
    text: Column, other: Column, in_step: bool = False, drifting: bool = False
) -> Column:
    """Split two texts at shared anchors into an ordered array of (`own`, `other`) segment pairs.

    With `in_step`, an anchor matches only near its proportional position. In repetitive texts it also occurs elsewhere,
    and splitting there would misalign all the segments in between. With `drifting`, it matches only near the position
    predicted by the previous match, which suits repetitive texts with unevenly distributed insertions.
    """

    def align(length: Column, other_length: Column) -> Column:
        # Each split scans the text up to its position, so longer texts use longer segments.
        step = greatest(lit(_MIN_SEGMENT_LENGTH), sqrt(length).cast("int"))

        def match_anchor_at(start: Column) -> Column:
            # Search near the proportional position first to keep repetitive texts aligned.
            search_start = greatest(
                lit(1), (start / length * other_length).cast("int") - _ANCHOR_LENGTH
            )
            return bind_once(
                F.substring(text, start, _ANCHOR_LENGTH), search_start, then=find_anchor
            )

        def find_anchor(anchor: Column, search_start: Column) -> Column:
            def retry_from_start(position: Column, substring: Column) -> Column:
                return when(position > 0, position).otherwise(
                    F.position(substring, other)
                )

            def keep_if_in_range(position: Column, max_position: Column) -> Column:
                return when(position <= max_position, position).otherwise(0)

            match = F.position(anchor, other, search_start)
            return (
                bind_once(match, search_start + step, then=keep_if_in_range)
                if in_step
                else bind_once(match, anchor, then=retry_from_start)
            )

        def pair_segments(starts: Column, positions: Column) -> Column:
            matched = F.filter(starts, lambda _, i: positions[i] > 0)
            sides = _split_at(text, matched, length), _split_at(
                other, array_remove(positions, 0), other_length
            )
            return zip_with(
                *sides, lambda a, b: struct(a.alias("own"), b.alias("other"))
            )

        starts = array_remove(
            sequence(lit(0), greatest(lit(0), length - _ANCHOR_LENGTH), step), 0
        )
        positions = (
            _find_anchors_with_drift(text, other, starts, step)
            if drifting
            else transform(starts, match_anchor_at)
        )
        return bind_once(starts, positions, then=pair_segments)

    return bind_once(F.length(text), F.length(other), then=align)


def _find_anchors_with_drift(
    text: Column, other: Column, starts: Column, step: Column
) -> Column:
    """Return, for the anchor at each start, the match in `other` nearest its expected position, or 0 if none is found.

    The search radius grows with each consecutive miss.
    """

    def match_next_anchor(acc: Column, start: Column) -> Column:
        expected = acc.place + start - acc.start
        radius = start - acc.start - step + 2 * _ANCHOR_LENGTH
        anchor = F.substring(text, start, _ANCHOR_LENGTH)
        after, before = (
            F.substring(other, pos, radius + _ANCHOR_LENGTH)
            for pos in (expected, expected - radius)
        )

        def record_nearest_match(ahead: Column, behind: Column) -> Column:
            is_behind = (behind > 0) & ((ahead == 0) | (behind < ahead))
            position = (
                when(is_behind, expected - behind + 1)
                .when(ahead > 0, expected + ahead - 1)
                .otherwise(0)
            )
            return struct(
                when(position > 0, start).otherwise(acc.start).alias("start"),
                when(position > 0, position).otherwise(acc.place).alias("place"),
                array_append(acc.places, position).alias("places"),
            )

        return bind_once(
            F.position(anchor, after),
            F.position(reverse(anchor), reverse(before)),
            then=record_nearest_match,
        )

    return aggregate(
        starts,
        expr("struct(0 AS start, 0 AS place, array()::array<int> AS places)"),
        match_next_anchor,
    ).places


def _split_at(text: Column, positions: Column, length: Column) -> Column:
    starts, ends = (
        sort_array(array_append(positions, boundary))
        for boundary in (lit(1), length + 1)
    )
    return zip_with(
        starts, ends, lambda start, end: F.substring(text, start, end - start)
    )


def _trim_common_segments(
    segments: Column, then: Callable[[Column, Column], Column]
) -> Column:
    """Apply `then` to both texts after trimming their common leading and trailing segments, which need no edits."""
    is_changed = transform(segments, lambda segment: segment.own != segment.other)
    first, from_end = (
        array_position(flags, True).cast("int")
        for flags in (is_changed, reverse(is_changed))
    )
    trimmed = F.slice(segments, first, F.size(segments) + 2 - first - from_end)
    return bind_once(
        array_join(trimmed.own, ""), array_join(trimmed.other, ""), then=then
    )
