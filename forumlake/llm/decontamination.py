"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A to Z are lower-cased, and non-alphanumeric ASCII characters
separate words. Every window of consecutive item words (n-gram) is added to an automaton, which scans each document
once. The documents are never shuffled.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from forumlake.llm.text import lower_ascii, matches, text_or_empty
from forumlake.sources.scratch import ScratchSpace

WINDOW_WORDS = 10
# In every Python worker, an automaton uses about fifty times as much memory as the text of its windows.
AUTOMATON_BYTES = 4 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTE_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
# A position in a document is a zero-based word index and a code point offset into the original text.
_POSITIONS_TYPE = pa.list_(pa.struct({"word": pa.int64(), "offset": pa.int64()}))
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "starts": _POSITIONS_TYPE,
        "ends": _POSITIONS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the benchmark overlap for each row of `docs`: doc_id, n_words, n_hit, item_ids, spans.

    `fields` are the benchmark's text columns, such as question and answer. A field shorter than a window counts as one
    window. `n_hit` counts the words covered by any matched window, and `spans` are the contiguous ranges of those
    words, as `start` and exclusive `end` in code points of the original text. `item_ids` are distinct and sorted as
    strings.

    A null or empty text has no words, and an empty benchmark matches nothing. An item with a null id still matches but
    is omitted from `item_ids`. Duplicate documents each get a row; duplicate items count once.
    """
    scanned_df = _scan_documents(
        docs.select("doc_id", "text"), benchmark, fields, window_words, automaton_bytes
    )
    # Merge intervals: with starts and ends sorted independently, a span begins where a start exceeds the previous end.
    spans_df = scanned_df.selectExpr(
        "row.doc_id",
        "n_words",
        "item_ids",
        "filter(starts, (place, i) -> i = 0 OR place.word > ends[i - 1].word) AS opens",
        "filter(ends, (place, i) -> i = size(ends) - 1 OR starts[i + 1].word > place.word) AS closes",
    )
    return spans_df.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(zip_with(opens, closes, (a, b) -> b.word - a.word), 0L, (total, n) -> total + n) AS n_hit",
        "item_ids",
        "zip_with(opens, closes, (a, b) -> named_struct('start', a.offset, 'end', b.offset)) AS spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that have no benchmark overlap (see `find_overlaps`), keeping all columns."""
    return (
        _scan_documents(docs, benchmark, fields, window_words, automaton_bytes)
        .where("size(starts) = 0")
        .select("row.*")
    )


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_words: int,
    automaton_bytes: int,
) -> DataFrame:
    """Each `row` with its occurrences. Windows beyond one automaton's size are dealt over several, a pass for each."""
    scratch = ScratchSpace(docs.sparkSession, "decontamination")
    windows_df, metrics = scratch.save_and_measure(
        _build_benchmark_windows(benchmark, fields, window_words),
        size=F.sum(octet_length("words")),
    )
    num_passes = math.ceil((metrics["size"] or 1) / automaton_bytes)
    scanned_df = docs.select(struct("*").alias("row"), array().alias("scans"))
    for pass_index in range(num_passes):
        if pass_index:
            scanned_df = scratch.save(scanned_df)
            scratch.keep_only(windows_df, scanned_df)
        scan_udf = _make_scan_udf(
            windows_df.where(
                f"pmod(xxhash64(words, item_id), {num_passes}) = {pass_index}"
            )
        )
        scanned_df = scanned_df.withColumn(
            "scans", concat("scans", array(scan_udf(text_or_empty("row.text"))))
        )
    position_exprs = (
        f"sort_array(flatten(scans.{name})) AS {name}" for name in ("starts", "ends")
    )
    return scanned_df.selectExpr(
        "row",
        "scans[0].n_words AS n_words",
        *position_exprs,
        "sort_array(array_distinct(flatten(scans.item_ids))) AS item_ids",
    )


def _build_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    field_words = array(
        *(matches(lower_ascii(text_or_empty(field)), _WORD.pattern) for field in fields)
    )
    starts = f"sequence(1, greatest(1, size(words) - {window_words} + 1))"
    return (
        benchmark.select(
            col("item_id").cast("string"), explode(field_words).alias("words")
        )
        .where("size(words) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform({starts}, i -> array_join(slice(words, i, {window_words}), ' ')))",
        )
        .toDF("item_id", "words")
    )


def _make_scan_udf(windows_df: DataFrame) -> Callable[[Column], Column]:
    automaton = ahocorasick.Automaton()
    for item_id, words in windows_df.collect():
        pattern = _to_padded_string(words.encode())
        if pattern not in automaton:
            automaton.add_word(pattern, (words.count(" ") + 1, set()))
        automaton.get(pattern)[1].add(item_id)
    automaton.make_automaton()
    broadcast_automaton = windows_df.sparkSession.sparkContext.broadcast(
        automaton if len(automaton) else None
    )

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_scan(text.as_py(), broadcast_automaton.value) for text in texts],
                _SCAN_RESULT_TYPE,
            )

    return scan


def _to_padded_string(words: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _scan(text: str, automaton: ahocorasick.Automaton | None) -> dict:
    words = text.encode().translate(_BYTE_NORMALISATION_TABLE).split()
    normalised = _to_padded_string(b" ".join(words))
    occurrences = []
    item_ids = set()
    position = 0
    words_read = 0
    for match_end, (window_length, matched_ids) in (
        automaton.iter(normalised) if automaton else ()
    ):
        words_read += normalised.count(" ", position, match_end)
        position = match_end
        occurrences.append((words_read - window_length, words_read))
        item_ids |= matched_ids
    word_spans = [word.span() for word in _WORD.finditer(text)] if occurrences else []
    return {
        "n_words": len(words),
        "starts": [(start, word_spans[start][0]) for start, _ in occurrences],
        "ends": [(end, word_spans[end - 1][1]) for _, end in occurrences],
        "item_ids": list(item_ids - {None}),
    }
