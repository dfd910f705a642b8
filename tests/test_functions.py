from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import lit

from forumlake.engagement.velocity import score_posts
from forumlake.functions import numbers, posts, times
from forumlake.sources.literals import literal_table


def evaluate(spark, expression, values, sql_type):
    df = literal_table(spark, [(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_parse_integer_accepts_only_ascii_integers(spark):
    valid = {
        "1": 1,
        "01": 1,
        " 1 ": 1,
        "\t+7\r\n": 7,
        "-3": -3,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        "",
        " ",
        "x",
        "1.0",
        "1.",
        "1,204",
        "1e2",
        "1 2",
        "+",
        "\x011",
        " 1",
        "１",
        str(2**63),
        None,
    ]
    actual = evaluate(
        spark, numbers.parse_integer("value"), [*valid, *invalid], "string"
    )
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_percentage_rounds_half_up(spark):
    cases = {
        (1, 800): 0.13,
        (201, 20_000): 1.01,
        (1, 3): 33.33,
        (2, 3): 66.67,
        (0, 5): 0.0,
        (0, 0): None,
    }
    df = literal_table(spark, cases, "part bigint, whole bigint")
    assert [
        row[0] for row in df.select(numbers.percentage("part", "whole")).collect()
    ] == list(cases.values())


def test_fraction_sort_key_preserves_order_beyond_double_precision(spark):
    large_int = 10**17
    fractions = [
        (large_int + 1, large_int),
        (large_int + 2, large_int + 1),
        (1, 3),
        (2, 6),
        (0, 9),
        (10**25, 10**10),
    ]
    df = literal_table(
        spark,
        [(Decimal(a), b) for a, b in fractions],
        "total decimal(28,0), count bigint",
    )
    keys = [
        tuple(row[0])
        for row in df.select(numbers.fraction_sort_key("total", "count")).collect()
    ]
    values = [Fraction(*fraction) for fraction in fractions]
    assert [sorted(set(keys)).index(key) for key in keys] == [
        sorted(set(values)).index(value) for value in values
    ]


def test_rescale_spans_10_to_100_and_returns_50_for_zero_range(spark):
    assert evaluate(
        spark, numbers.rescale("value", lit(2), lit(6)), [2, 3, 6], "double"
    ) == [10, 32.5, 100]
    assert evaluate(spark, numbers.rescale("value", lit(2), lit(2)), [2], "double") == [
        50
    ]


def test_history_timestamps_convert_to_whole_utc_seconds(spark):
    cases = {
        1234567890900000000: "2009-02-13 23:31:30",
        1234567890999999999: "2009-02-13 23:31:31",
        1236479400000000000: "2009-03-08 02:30:00",
        -1500000000: "1969-12-31 23:59:59",
        None: None,
    }
    assert evaluate(
        spark, times.nanos_to_whole_second("value").cast("string"), cases, "bigint"
    ) == list(cases.values())


def test_timestamps_round_down_before_and_after_epoch(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    epoch = datetime(1970, 1, 1)
    assert evaluate(spark, times.nanos_to_timestamp("value"), [-1, 999], "bigint") == [
        before_epoch,
        epoch,
    ]
    assert evaluate(
        spark, times.epoch_seconds("value"), [before_epoch], "timestamp_ntz"
    ) == [-1]


def test_timezone_aware_parameters_are_converted_to_utc(spark):
    aware_datetime = datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=1)))
    assert spark.range(1).select(times.moment(aware_datetime)).first()[0] == datetime(
        1970, 1, 1, 1
    )
    assert times.epoch_nanos(aware_datetime) == 3600 * 10**9


def test_tag_list_drops_duplicate_and_empty_tags(spark):
    cases = {
        "|a|b|a|": ["a", "b"],
        "a|b": ["a", "b"],
        "|C#| c#|": ["C#", " c#"],
        "": [],
        None: None,
    }
    assert evaluate(spark, posts.tag_list("value"), cases, "string") == list(
        cases.values()
    )
    assert evaluate(spark, posts.split_tags("value"), ["|a|", ""], "string") == [
        ["", "a", ""],
        [""],
    ]


def test_velocity_matches_known_values(spark):
    as_of = datetime(2012, 1, 1)
    rows = [
        ("ordinary", as_of - timedelta(hours=8), 100, 2, 1),
        ("exactly half a cent", as_of - timedelta(hours=200), 1, None, None),
        ("rounds to nothing", as_of - timedelta(hours=201), 1, None, None),
        ("a microsecond old", as_of - timedelta(microseconds=1), 1, 0, 0),
        ("no points", as_of - timedelta(hours=1), 5, 0, -1),
        ("no age", as_of, 5, 0, 0),
        ("undated", None, 5, 0, 0),
    ]
    schema = "name string, creation_date timestamp_ntz, view_count int, answer_count smallint, score int"
    scored = score_posts(literal_table(spark, rows, schema), as_of)
    assert {row.name: (row.hours_old, row.velocity) for row in scored.collect()} == {
        "ordinary": (8.0, 15.63),
        "exactly half a cent": (200.0, 0.01),
        "rounds to nothing": (201.0, 0.0),
        "a microsecond old": (0.0, 3597.12),
    }
