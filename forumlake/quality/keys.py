"""Primary and foreign key checks. `tables` maps dump table names to DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bit_xor, col, count, expr

from forumlake.functions.bitsets import bit_mask, block_index
from forumlake.operators.unions import union_all
from forumlake.sources.literals import literal_table
from forumlake.sources.scratch import materialize

# (child table, foreign key column, parent table)
FOREIGN_KEYS = [
    ("posts", "owner_user_id", "users"),
    ("comments", "user_id", "users"),
    ("votes", "user_id", "users"),
    ("badges", "user_id", "users"),
    ("posthistory", "user_id", "users"),
    ("comments", "post_id", "posts"),
    ("votes", "post_id", "posts"),
    ("posthistory", "post_id", "posts"),
    ("postlinks", "post_id", "posts"),
    ("postlinks", "related_post_id", "posts"),
]
_KEY_COUNTS = ("row_count", "null_ids", "duplicate_ids")


def primary_key_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Count each table's rows, null ids, extra rows with duplicate ids, and ids with conflicting rows.

    A first pass scans only the ids to count them and find duplicate candidates. Only those rows are compared in full.
    """
    spark = next(iter(tables.values())).sparkSession
    table_names = literal_table(
        spark,
        enumerate(f"raw_{name}" for name in tables),
        "number int, table_name string",
    )
    combined_df = union_all(
        df.selectExpr(
            f"{table_index} AS number", "bigint(id) AS id", f"struct(*) AS {name}"
        )
        for table_index, (name, df) in enumerate(tables.items())
    )
    id_blocks = materialize(_summarize_id_blocks(combined_df), "id_blocks")
    totals = id_blocks.groupBy("number").agg(
        *(F.sum(name).alias(name) for name in _KEY_COUNTS)
    )
    conflicts = (
        _filter_duplicate_candidates(combined_df, id_blocks)
        .distinct()
        .groupBy("number", "id")
        .count()
        .groupBy("number")
        .agg(expr("count(id) FILTER (WHERE count > 1) AS conflicting_ids"))
    )
    findings = (
        table_names.join(totals, "number", "left")
        .join(conflicts, "number", "left")
        .drop("number")
        .fillna(0)
    )
    return findings.withColumn("passed", expr("null_ids = 0 AND duplicate_ids = 0"))


def orphan_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows and distinct values that reference a missing user or post, per foreign key. Nulls are not orphans.

    Child rows are pre-aggregated by key to avoid join skew from hot keys, and each parent table is joined only once.
    """
    fk_rows = [
        (fk_index, f"raw_{child}", column, f"raw_{parent}")
        for fk_index, (child, column, parent) in enumerate(FOREIGN_KEYS)
        if child in tables
    ]
    fk_schema = (
        "number int, child_table string, child_column string, parent_table string"
    )
    fk_lookup = literal_table(tables["posts"].sparkSession, fk_rows, fk_schema)
    parents = sorted({parent for _, _, parent in FOREIGN_KEYS})
    totals = (
        union_all(_count_foreign_key_values(parent, tables) for parent in parents)
        .groupBy("number")
        .agg(
            expr("sum(count) FILTER (WHERE id IS NOT NULL) AS checked_rows"),
            expr("sum(count) FILTER (WHERE id IS NULL) AS null_rows"),
            expr(
                "sum(count) FILTER (WHERE id IS NOT NULL AND found IS NULL) AS orphan_rows"
            ),
            expr("count(id) FILTER (WHERE found IS NULL) AS orphan_ids"),
        )
    )
    return fk_lookup.join(totals, "number", "left").drop("number").fillna(0)


def _count_foreign_key_values(parent: str, tables: dict[str, DataFrame]) -> DataFrame:
    fk_values = union_all(
        tables[child].selectExpr(f"{fk_index} AS number", f"{column} AS id")
        for fk_index, (child, column, referenced_table) in enumerate(FOREIGN_KEYS)
        if referenced_table == parent and child in tables
    )
    return (
        fk_values.groupBy("number", "id")
        .count()
        .join(tables[parent].selectExpr("id", "true AS found"), "id", "left")
    )


def _summarize_id_blocks(df: DataFrame) -> DataFrame:
    """Return key counts and a candidate bitmask (`suspects`) per id `block` with duplicates; roll up the other blocks.

    Ids that occur an even number of times are duplicates. If they don't account for all extra rows, every id in the
    block is a candidate.
    """
    return (
        df.groupBy("number", block_index("id").alias("block"))
        .agg(
            count("*").alias("row_count"),
            bit_or(bit_mask("id")).alias("any"),
            bit_xor(bit_mask("id")).alias("odd"),
        )
        .selectExpr(
            "*",
            "if(block IS NULL, row_count, 0) AS null_ids",
            "coalesce(row_count - bit_count(any), 0) AS duplicate_ids",
            "if(bit_count(any & ~odd) = duplicate_ids, any & ~odd, any) AS suspects",
        )
        .groupBy(
            "number", expr("if(duplicate_ids > 0, block, NULL) AS block"), "suspects"
        )
        .agg(*(F.sum(name).alias(name) for name in _KEY_COUNTS))
    )


def _filter_duplicate_candidates(df: DataFrame, id_blocks: DataFrame) -> DataFrame:
    candidate_masks = id_blocks.selectExpr("number AS of_table", "block", "suspects")
    in_block = expr("number = of_table") & (block_index("id") == col("block"))
    return df.join(
        candidate_masks,
        in_block & (bit_mask("id").bitwiseAND(col("suspects")) != 0),
        "left_semi",
    )
