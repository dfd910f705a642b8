"""Parsers for the two encoded columns of a post: its type code and its tag list."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, col, split, when

from forumlake.functions import ColumnOrName
from forumlake.functions.numbers import parse_integer

QUESTION, ANSWER = 1, 2
TAG_SEPARATOR = "|"


def post_type_code() -> Column:
    """Parse `post_type_id` as an integer, or null if invalid. The common values '1' and '2' skip the regex."""
    raw_type_id = col("post_type_id")
    return (
        when(raw_type_id == "1", QUESTION)
        .when(raw_type_id == "2", ANSWER)
        .otherwise(parse_integer(raw_type_id))
    )


def is_question() -> Column:
    """Return whether a post is a question."""
    return post_type_code() == QUESTION


def is_answer() -> Column:
    """Return whether a post is an answer."""
    return post_type_code() == ANSWER


def split_tags(tags: ColumnOrName = "tags") -> Column:
    """Split pipe-delimited tags, keeping empty strings and duplicates: '|a|' gives ['', 'a', '']."""
    return split(tags, r"\|")


def tag_list(tags: ColumnOrName = "tags") -> Column:
    """Return the distinct non-empty tags in order of first appearance, preserving case and whitespace."""
    return array_distinct(array_remove(split_tags(tags), ""))
