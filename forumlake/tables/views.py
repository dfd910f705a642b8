"""Compatibility views for SQL written against a dump with camel case column names."""

from forumlake.sources.schemas import DUMP_TABLES, POSTS, USERS
from forumlake.sources.warehouse import Warehouse
from forumlake.tables.versioned import METADATA_COLUMNS

# Maps each table to the source its columns come from.
_SOURCES = DUMP_TABLES | {
    "fact_posts": POSTS,
    "dim_users": USERS,
    "engagement_velocity": POSTS,
}


def create_camel_case_views(warehouse: Warehouse, target: Warehouse) -> None:
    """Create a camel case view in `target` for each table in `warehouse`, excluding load metadata columns.

    No data is copied, and the views stay up to date when the tables are refreshed.
    """
    for table in warehouse.tables():
        columns = (
            warehouse.read(table)
            .drop(*METADATA_COLUMNS if table in _SOURCES else ())
            .columns
        )
        select_list = ", ".join(
            f"`{column}` AS `{_view_column_name(table, column)}`" for column in columns
        )
        query = f"SELECT {select_list} FROM {warehouse.qualified(table)}"
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {target.qualified(table)} AS {query}"
        )


def _view_column_name(table: str, column: str) -> str:
    if column == "post_type":
        return "postType"
    source = _SOURCES.get(table)
    return (
        source.camel_case_name(column)
        if source and column in source.columns
        else column
    )
