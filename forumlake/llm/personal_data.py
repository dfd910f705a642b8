"""Detect personal data (PII) with rules and context-pattern bootstrapping, using only Spark SQL.

A mention is any substring that looks like an identifier. Mentions containing a valid email address, IP address, card
number or phone number are seeds. The words around a mention form its context patterns, such as "reach me at _".
Patterns and distinct identifiers form a bipartite graph that is scored iteratively (Agichtein and Gravano, 2000): a
pattern's confidence is derived from its identifiers, and reliable patterns propagate their confidence to identifiers
that no rule matches. These in turn support further patterns.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from forumlake.llm.text import bind_once, matches, text_or_empty
from forumlake.operators.skew import hot_keys, salted_join, skew_join
from forumlake.sources.scratch import ScratchSpace, materialize

# Span kind for identifiers discovered through context patterns.
DISCOVERED_KIND = "identifier"
MIN_CONFIDENCE = 0.7

# A run of letters and symbols containing a digit or @, plus any digit groups after spaces or parentheses. Every rule
# match falls within a single mention. Here and in the rules, lookbehinds and possessive quantifiers do not change the
# matches. They keep matching linear and avoid stack overflows on very long runs.
_IDENTIFIER_CHARACTER = r"[A-Za-z0-9._%+@/-]"
_MENTION_PATTERN = (
    rf"(?<!{_IDENTIFIER_CHARACTER})[A-Za-z._%+/-]*+[0-9@]{_IDENTIFIER_CHARACTER}*+"
    rf"(?:[\x20().-]++[0-9]{_IDENTIFIER_CHARACTER}*+)*+"
)
_CONTEXT_CHARACTERS = 64
# Pseudocount of non-PII identifiers added to each pattern, so that a few matches cannot make it reliable.
_CONFIDENCE_SMOOTHING = 2


@dataclass(frozen=True)
class _Rule:
    """A regex for one kind of personal data, with a SQL predicate that validates a match's `text` and `digits`."""

    kind: str
    pattern: str
    is_valid: str


_LUHN_SUM = (
    "aggregate(transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),"
    " 0, (total, n) -> total + if(n > 9, n - 9, n))"
)
_RULES = (
    _Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    _Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(text, '[.]'), part -> double(part) <= 255)",
    ),
    _Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"if(length(digits) BETWEEN 12 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    ),
    _Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "length(digits) BETWEEN 9 AND 15"),
)
RULE_KINDS = tuple(rule.kind for rule in _RULES)


def find_personal_data(
    docs: DataFrame,
    known_identifiers: DataFrame | None = None,
    passes: int | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's `doc_id` and `spans` (kind, start, end, confidence), sorted by start and then by rule order.

    Offsets are in code points, and ends are exclusive. Spans of `RULE_KINDS` have confidence 1, and those of different
    kinds may overlap. Discovered spans never overlap other spans. `known_identifiers` can supply extra seeds, such as
    customer numbers, in a `value` column. Once a pattern reaches `min_confidence`, its identifiers are accepted and
    tagged wherever they occur. An identifier needs at least six characters, including an @ or at least four digits.
    Bootstrapping runs until a pass adds no identifier and raises no confidence, or for at most `passes` passes if set.

    Null or empty text has no spans. Duplicate rows each get their spans but do not affect confidence scores.
    """
    mentions = materialize(_extract_mentions(docs), "mentions")
    scored_mentions = skew_join(
        mentions,
        _discover_identifiers(mentions, known_identifiers, passes, min_confidence),
        "value",
        "left",
    )
    scored_mentions = scored_mentions.withColumn(
        "confidence", col("confidence").cast("double")
    )
    discovered_spans = f"array(struct(start, {len(_RULES)} AS kind, start + length(value) AS end, confidence))"
    rule_spans = "transform(ruled, span -> struct(span.start, span.kind, span.end, 1D AS confidence))"
    spans = expr(
        f"CASE WHEN size(ruled) > 0 THEN {rule_spans} WHEN confidence > 0 THEN {discovered_spans} END"
    )
    kinds = lit([*RULE_KINDS, DISCOVERED_KIND])

    def resolve_kind_name(span: Column) -> Column:
        other_fields = (
            span[name].alias(name) for name in ("start", "end", "confidence")
        )
        return struct(kinds[span.kind].alias("kind"), *other_fields)

    sorted_spans = transform(
        sort_array(flatten(collect_list(spans))), resolve_kind_name
    )
    return (
        scored_mentions.groupBy("row_id", "doc_id")
        .agg(sorted_spans.alias("spans"))
        .drop("row_id")
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention, or one row with null mention fields for a text without any.

    `ruled` holds the spans matched by the rules. `value` is null unless the mention is a candidate identifier.
    """
    texts = docs.select(
        monotonically_increasing_id().alias("row_id"),
        "doc_id",
        text_or_empty().alias("text"),
    )
    mention_matches = when(
        col("text").rlike("[0-9@]"), _find_matches(col("text"), _MENTION_PATTERN)
    )
    mentions = texts.select(
        "row_id", "doc_id", explode_outer(mention_matches).alias("mention")
    )

    def match_rule(rule_index: int, rule: _Rule) -> Column:
        return transform(
            _find_matches(col("mention.text"), rule.pattern),
            lambda m: m.withField("kind", lit(rule_index)),
        )

    checks = " ".join(
        f"WHEN {rule_index} THEN {rule.is_valid}"
        for rule_index, rule in enumerate(_RULES)
    )
    digits = "array(regexp_replace(m.text, '[^0-9]', ''))"
    is_valid = f"zip_with(array(m.text), {digits}, (text, digits) -> CASE m.kind {checks} END)[0]"
    span = "struct(mention.start + m.start AS start, m.kind, mention.start + m.start + length(m.text) AS end)"
    matched = mentions.select(
        "*",
        concat(
            *(match_rule(rule_index, rule) for rule_index, rule in enumerate(_RULES))
        ).alias("matches"),
        expr("trim(TRAILING '._%+/-' FROM mention.text) AS value"),
    )
    is_candidate = "length(value) >= 6 AND (contains(value, '@') OR regexp_count(value, '[0-9]') >= 4)"
    return matched.select(
        "row_id",
        "doc_id",
        "mention.start",
        expr(f"if({is_candidate}, value, NULL) AS value"),
        expr(f"transform(filter(matches, m -> {is_valid}), m -> {span}) AS ruled"),
        when(expr(is_candidate), _context_patterns(col("mention"))).alias("patterns"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the matches of `pattern`, each with its `text`, `start` offset, and `before` and `after` context."""

    def build_match_structs(match_texts: Column, gaps: Column) -> Column:
        end_offsets = _prefix_sums(
            transform(match_texts, lambda match, i: length(gaps[i]) + length(match))
        )
        return transform(
            end_offsets,
            lambda end, i: struct(
                match_texts[i].alias("text"),
                (end - length(match_texts[i])).alias("start"),
                F.right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return bind_once(
        matches(text, pattern), split(text, pattern), then=build_match_structs
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a doubling stride. Appending one sum at a time would copy the array at every step."""
    steps = sequence(lit(0), floor(log2(size(values) + 1)).cast("int"))
    strides = transform(steps, lambda step: F.pow(2, step).cast("int"))

    def add_shifted_sums(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + zeroifnull(get(sums, i - stride))
        )

    return aggregate(strides, values.cast("array<int>"), add_shifted_sums)


def _context_patterns(mention: Column) -> Column:
    """Build patterns from the tokens on a mention's line: one to three before it, two after, and one on each side."""
    token_pattern = r"[\p{L}\p{M}]+|\S"
    before = reverse(
        matches(lower(substring_index(mention.before, "\n", -1)), token_pattern)
    )
    after = matches(lower(substring_index(mention.after, "\n", 1)), token_pattern)

    def build_patterns(left: Column, right: Column) -> Column:
        def build_pattern(n_left: int, n_right: int) -> Column:
            parts = (
                reverse(F.slice(left, 1, n_left)),
                lit("_"),
                F.slice(right, 1, n_right),
            )
            return when(
                (size(left) >= n_left) & (size(right) >= n_right),
                concat_ws(" ", *parts),
            )

        return array_compact(
            array(
                build_pattern(1, 0),
                build_pattern(2, 0),
                build_pattern(3, 0),
                build_pattern(1, 1),
                build_pattern(0, 2),
            )
        )

    return bind_once(before, after, then=build_patterns)


def _discover_identifiers(
    mentions: DataFrame,
    known_identifiers: DataFrame | None,
    passes: int,
    min_confidence: float,
) -> DataFrame:
    """Return each accepted identifier's `value` and `confidence`. Decimals keep the sums independent of row order."""
    with ScratchSpace(mentions.sparkSession, "patterns") as scratch:
        edges = scratch.save(
            mentions.select("value", explode("patterns").alias("pattern")).distinct()
        )
        hot_values = hot_keys(edges, "value")
        hot_patterns = hot_keys(edges, "pattern")
        seeds = mentions.filter("size(ruled) > 0").select("value")
        seeds = (
            seeds
            if known_identifiers is None
            else seeds.union(known_identifiers.select("value"))
        )
        # Track total confidence too: an increase can make a pattern reliable next pass even without new identifiers.
        convergence_aggs = {
            "size": F.count("*"),
            "total": F.sum("confidence").cast("string"),
        }
        identifiers, previous_metrics = scratch.save_and_measure(
            seeds.dropna()
            .distinct()
            .selectExpr("value", "CAST(1 AS decimal(7, 6)) AS confidence"),
            **convergence_aggs,
        )
        for _ in count() if passes is None else range(passes):
            reliable_patterns = (
                salted_join(edges, identifiers, "value", hot_values, "left")
                .groupBy("pattern")
                .agg(
                    expr(
                        f"CAST(sum(confidence) / (count(*) + {_CONFIDENCE_SMOOTHING}) AS decimal(7, 6)) AS confidence"
                    )
                )
                .filter(col("confidence") >= min_confidence)
            )
            discovered = salted_join(
                edges, reliable_patterns, "pattern", hot_patterns
            ).select("value", "confidence")
            identifiers, metrics = scratch.save_and_measure(
                identifiers.union(discovered)
                .groupBy("value")
                .agg(F.max("confidence").alias("confidence")),
                **convergence_aggs,
            )
            scratch.keep_only(edges, identifiers)
            if metrics == previous_metrics:
                break
            previous_metrics = metrics
        return materialize(identifiers, "identifiers")
