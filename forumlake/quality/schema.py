"""Validate source file schemas against the schema contract for consumers of the dump."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from forumlake.sources.dump import Dump
from forumlake.sources.literals import literal_table
from forumlake.sources.schemas import DUMP_TABLES

_INTEGER_TYPES = ["tinyint", "smallint", "int", "bigint"]
_STATUSES_BY_SEVERITY = ["missing", "mismatch", "unexpected", "widened", "ok"]

# The contract uses 32-bit ids where the declared schema uses 64-bit ids. These columns are special cases.
_EXPECTED_TYPE_OVERRIDES = {
    ("users", "about_me"): "string",
    ("badges", "tag_based"): "bigint",
    ("postlinks", "id"): "bigint",
    ("posthistory", "id"): "bigint",
    ("posthistory", "revision_guid"): "string",
    ("posthistory", "creation_date"): "string",
}


def expected_types(table: str) -> dict[str, str]:
    """Return the expected SQL type of each column in a dump table."""
    return {
        column: _EXPECTED_TYPE_OVERRIDES.get(
            (table, column),
            "int" if declared == "bigint" else _normalize_timestamp_type(declared),
        )
        for column, declared in DUMP_TABLES[table].columns.items()
    }


def check_schemas(dump: Dump) -> DataFrame:
    """Return a status per expected or actual column: 'ok', 'widened', 'missing', 'unexpected' or 'mismatch'.

    Every file is checked using its original column names. If files differ, the most severe status is reported.
    """
    results = []
    for table, schemas in dump.file_schemas().items():
        expected, types_per_schema = expected_types(table), list(
            map(_actual_types, schemas)
        )
        for column in dict.fromkeys(
            [*expected, *(column for actual in types_per_schema for column in actual)]
        ):
            expected_type = expected.get(column)
            actual_types = [
                actual.get(column)
                for actual in types_per_schema
                if expected_type or column in actual
            ]
            worst_type = min(
                actual_types,
                key=lambda sql_type: _STATUSES_BY_SEVERITY.index(
                    _classify_column_status(expected_type, sql_type)
                ),
            )
            results.append(
                (
                    f"raw_{table}",
                    column,
                    expected_type,
                    worst_type,
                    _classify_column_status(expected_type, worst_type),
                )
            )
    result_schema = "table_name string, column_name string, expected_type string, actual_type string, status string"
    return literal_table(dump.spark, results, result_schema)


def _actual_types(schema: StructType) -> dict[str, str]:
    return {
        field.name.lower(): _normalize_timestamp_type(field.dataType.simpleString())
        for field in schema
    }


def _normalize_timestamp_type(sql_type: str) -> str:
    return "timestamp" if sql_type == "timestamp_ntz" else sql_type


def _classify_column_status(expected: str | None, actual: str | None) -> str:
    if actual is None:
        return "missing"
    if expected is None:
        return "unexpected"
    if expected == actual:
        return "ok"
    wider_types = (
        _INTEGER_TYPES[_INTEGER_TYPES.index(expected) :]
        if expected in _INTEGER_TYPES
        else []
    )
    return "widened" if actual in wider_types else "mismatch"
