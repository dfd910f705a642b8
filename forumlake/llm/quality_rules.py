"""Reject documents whose text statistics are outliers for their language and source, using only Spark SQL.

Fixed thresholds suit only one kind of text. Instead, each language and source gets its own from a robust estimate that
low-quality documents can't skew, and each document is evaluated on all its statistics jointly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
)

from forumlake.llm.robust_outliers import (
    PRIOR_POINTS,
    SUPPORT_FRACTION,
    chi_square_quantile,
    with_robust_distance,
)
from forumlake.llm.text import WORD_PATTERN, matches, text_or_empty
from forumlake.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Gives a false positive rate of one in a million for normally distributed features.
CONFIDENCE_LEVEL = 0.999999

# Feature expressions and their minimum standard deviations. Logs and square roots make the rates roughly normal.
_FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source` and counts over its full text. Counts are 0 for null or empty text.

    n_words         words, delimited by ASCII whitespace
    word_chars      code points in words
    n_symbols       occurrences of # * $ % & | < >
    n_capitals      uppercase letters
    n_non_letters   code points in words that are neither letters nor marks
    n_lines         lines with at least one word
    n_dup_lines     such lines that duplicate an earlier one
    n_repeat_words  words inside any trigram that occurs more than once
    """
    texts = docs.select("doc_id", "lang", "source", text_or_empty().alias("text"))
    tokenized = texts.select(
        "*",
        matches("text", WORD_PATTERN).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace("text", r"[a-z\x20\x09-\x0D\p{Ll}]+", "").alias("unusual"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("unusual", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("unusual", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("unusual", lit(r"[^\p{L}\p{M}]")),
        "n_lines": size("lines"),
        "n_dup_lines": expr("size(lines) - size(array_distinct(lines))"),
        "n_repeat_words": expr(
            "size(array_distinct(flatten(transform(repeats, i -> array(i, i + 1, i + 2)))))"
        ),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return _with_repeated_trigrams(tokenized).select(
        "doc_id", "lang", "source", *count_cols
    )


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    confidence_level: float = CONFIDENCE_LEVEL,
    support_fraction: float = SUPPORT_FRACTION,
    prior_points: int = PRIOR_POINTS,
) -> DataFrame:
    """Return each row's `text_statistics` with `base_failed`, its Mahalanobis `distance` and a `kept` flag.

    A text fails the base rules if it has no words, fewer than `min_words`, or more than `max_repeat_percent` of them in
    repeated trigrams. It then has a null distance and is excluded from the robust estimate. Other texts are kept if
    their distance is within the `confidence_level` quantile for a normal population. A null language or source is
    grouped like any other value. Duplicate rows each count towards the estimate and get the same result.
    """
    fails_base_rules = f"n_words < {max(1, min_words)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    stats = materialize(text_statistics(docs), "statistics").withColumn(
        "base_failed", expr(fails_base_rules)
    )
    points = stats.filter("NOT base_failed").selectExpr(
        "*",
        "to_json(struct(lang, source)) AS group",
        f"array({', '.join(_FEATURE_STDDEV_FLOORS)}) AS point",
    )
    scored = with_robust_distance(
        materialize(points, "points"),
        list(_FEATURE_STDDEV_FLOORS.values()),
        support_fraction,
        prior_points,
    )
    all_docs = scored.drop("group", "point").unionByName(
        stats.filter("base_failed"), allowMissingColumns=True
    )
    max_distance = (
        chi_square_quantile(confidence_level, len(_FEATURE_STDDEV_FLOORS)) ** 0.5
    )
    return all_docs.withColumn(
        "kept", ~col("base_failed") & (col("distance") <= max_distance)
    )


def _with_repeated_trigrams(texts: DataFrame) -> DataFrame:
    """Add a `repeats` column with the start positions in `words` of trigrams that occur more than once.

    Sorting makes duplicate trigrams adjacent. The first sort is on packed longs, with a hash in the upper 32 bits and
    the position in the lower 32, so that only the few trigrams that share a hash need to be sorted as strings.
    """

    def select_duplicates(sorted_array: str, key_template: str) -> str:
        key, prev_key, next_key = (
            key_template.format(entry)
            for entry in (
                "entry",
                f"get({sorted_array}, k - 1)",
                f"get({sorted_array}, k + 1)",
            )
        )
        return (
            f"filter({sorted_array}, (entry, k) -> {key} IN ({prev_key}, {next_key}))"
        )

    packed_hash = "shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) + i"
    sorted_hashes = f"sort_array(transform(slice(words, 1, greatest(0, size(words) - 2)), (word, i) -> {packed_hash}))"
    duplicate_hashes = select_duplicates("numbers", "shiftright({}, 32)")
    candidate_positions = (
        f"transform({duplicate_hashes}, number -> int(number & {2**32 - 1}))"
    )
    trigrams = f"sort_array(transform({candidate_positions}, i -> struct(array_join(slice(words, i + 1, 3), ' ') AS text, i)))"
    repeat_positions = select_duplicates("windows", "{}.text") + ".i"
    for name, expression in {
        "numbers": sorted_hashes,
        "windows": trigrams,
        "repeats": repeat_positions,
    }.items():
        texts = texts.withColumn(name, expr(expression))
    return texts
