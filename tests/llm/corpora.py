"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two words",
    "ÀÉ àé İß 漢字 😀 a b a b a\x1cb a\x00b",
    "It's  here,\n\n  and they'll   go.\r\n'Twas <|endoftext|>  <|endoftext|>1234 5.6,x ",
]
# Column names the operators use internally, added to test inputs to detect name collisions.
CLASHING_NAMES = (
    "row unit size copies score fingerprint digest component_id document lines kept words group point value spans scans"
    " start n_words n_tokens distance weight"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with `DOCUMENTS_SCHEMA` plus the `CLASHING_NAMES` columns. Omitted trailing fields are null."""
    return table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit(name) for name in CLASHING_NAMES}
    )


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def words(rng: random.Random, num_words: int) -> list[str]:
    syllables = "ka lo mi ren tus va del po sha ni or ble".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate about `num_words` random words, split into sentences and lines."""
    sentences = (
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(num_words // 10)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def brute_force_components(nodes: Sequence, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    component_ids = {}
    for root in sorted(set(nodes)):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for candidate in nodes:
                if candidate not in component_ids and has_edge(node, candidate):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return component_ids
