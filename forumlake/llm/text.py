"""Shared column expressions for the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
    zip_with,
)

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def matches(text: Column | str, pattern: str) -> Column:
    """Extract all non-overlapping matches of `pattern`, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so that offsets are preserved."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(
    first: Column, second: Column, then: Callable[[Column, Column], Column]
) -> Column:
    """Evaluate two expressions once and pass them to `then`, so array lambdas do not recompute them per element."""
    return zip_with(array(first), array(second), then)[0]
