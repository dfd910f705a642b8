"""Run the operators with production settings on a folder's `documents`, `labels`, `benchmark` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from forumlake.llm.decontamination import find_overlaps
from forumlake.llm.extraction.main_text import extract_main_text, fit_extractor
from forumlake.llm.line_dedup import dedup_lines
from forumlake.llm.mixing import cyclic_weights, plan_mix
from forumlake.llm.near_duplicates import near_duplicate_groups
from forumlake.llm.personal_data import DISCOVERED_KIND, RULE_KINDS, find_personal_data
from forumlake.llm.quality_classifier import THRESHOLD, QualityModel, fit_quality_model
from forumlake.llm.quality_rules import apply_quality_rules
from forumlake.llm.token_counts import count_tokens
from forumlake.llm.token_files import read_token_files, write_token_files
from forumlake.llm.tokenization import tokenizer_path
from forumlake.sources.scratch import run_folder, unique_name

CONTEXT_TOKENS = 1024
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the third of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train the quality classifier on `docs` using the labels in `folder`, excluding the held-out split."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def write_and_report_tokens(
    docs: DataFrame, output_path: str | None = None
) -> DataFrame:
    """Write token files, then read them back to report each document's offset, token count and checksum.

    Without an `output_path`, the files are temporary and last until the application ends.
    """
    output_path = (
        output_path or f"{run_folder(docs.sparkSession)}/{unique_name('tokens')}"
    )
    write_token_files(docs, output_path, tokenizer_path(), END_ID)
    stored_tokens = read_token_files(docs.sparkSession, output_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels and score every document."""
    docs = read_table(spark, folder, "documents")
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return (
        train_quality_model(docs, folder)
        .score(docs)
        .select("doc_id", is_held_out().alias("held_out"), "score", predicted)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, count and digest of matched items, and spans."""
    return find_overlaps(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "array_join(transform(spans, span -> concat_ws(':', span.start, span.end)), ',') AS spans",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents whose text statistics are outliers for their language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = apply_quality_rules(read_table(spark, folder, "documents"))
    return scored.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 3).alias("distance"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_extractor(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of the same total size with reweighted sources."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's personal data spans, with counts per kind and a digest of the rule-based spans."""

    def serialise_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    rule_spans = f"filter(spans, span -> span.kind <> '{DISCOVERED_KIND}')"
    return find_personal_data(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *map(count_spans, RULE_KINDS),
        f"sha2({serialise_spans(rule_spans)}, 256) AS base_sha256",
        f"{serialise_spans('spans')} AS spans",
        count_spans(DISCOVERED_KIND),
    )


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files for all documents and report each document's stored offset, token count and checksum."""
    return write_and_report_tokens(read_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without lines that are near duplicates of an earlier line."""
    return dedup_lines(read_table(spark, folder, "documents"))
