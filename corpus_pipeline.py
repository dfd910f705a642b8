"""Convert raw documents to token files: filter by quality, deduplicate, decontaminate, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES DESTINATION

TABLES is a directory containing `documents`, `labels` and `benchmark`. Each stage reads the previous stage's full
output from Parquet in the shared directory, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from forumlake.llm.decontamination import drop_contaminated
from forumlake.llm.mixing import cyclic_weights, mix_sources
from forumlake.llm.near_duplicates import drop_near_duplicates
from forumlake.llm.queries import (
    SOURCE_WEIGHTS,
    train_quality_model,
    read_table,
    write_and_report_tokens,
)
from forumlake.session import build_session
from forumlake.sources.scratch import ScratchSpace, shuffle_cleanup

# By default Spark sends Python 10,000 documents per Arrow batch, and each running task holds several copies of it.
ARROW_BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to bound off-heap memory. The setting is not restored because stages run lazily."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if there are no usable labels."""
    limit_arrow_batch_size(spark)
    return train_quality_model(docs, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their `doc_id`."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Write token files and read them back, returning doc_id, start, n_tokens and ids_crc32 for each document."""
    limit_arrow_batch_size(spark)
    return write_and_report_tokens(docs, destination)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on `documents`. The token files are kept only if a `destination` is given."""
    *transform_stages, (_, output_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with shuffle_cleanup(spark), ScratchSpace(spark, "corpus") as scratch:
        for _, stage in transform_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
        return output_stage(spark, docs, sf_dir, destination)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument("tables")
    parser.add_argument("destination")
    arguments = parser.parse_args()
    stored = run(
        build_session("corpus-pipeline"), arguments.tables, arguments.destination
    )
    stored.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
