"""Build a single table from a dump without requiring existing upstream tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumlake.defaults import AS_OF
from forumlake.session import map_concurrently
from forumlake.sources.dump import Dump
from forumlake.sources.warehouse import Warehouse
from forumlake.tables import bronze, gold, silver
from forumlake.tables.job import TableJob


def derive_table(dump: Dump, name: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute a bronze, silver or gold table directly from the dump, without materializing upstream tables."""
    upstream_jobs = [
        *bronze.build_jobs(dump),
        silver.fact_posts_job(),
        silver.dim_users_job(),
        gold.activation_rate_job(),
        gold.engagement_velocity_job(as_of=as_of),
    ]
    job = next(job for job in upstream_jobs if job.name == name)
    inputs = map_concurrently(
        dump.spark, lambda table: derive_table(dump, table, as_of), job.inputs
    )
    return job.transform(**dict(zip(job.inputs, inputs, strict=True)))


def build(
    spark: SparkSession, source: str, job: TableJob, as_of: datetime = AS_OF
) -> DataFrame:
    """Materialize the inputs of `job` in a temporary warehouse, run it, and return the stored table."""
    dump = Dump(spark, source)
    warehouse = Warehouse.temporary(spark)
    map_concurrently(
        spark,
        lambda name: warehouse.replace(name, derive_table(dump, name, as_of)),
        job.inputs,
    )
    return job.run(warehouse)
