"""Resumable full refresh from raw files to the bronze, silver, gold and chart tables, with data quality checks."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from forumlake.defaults import FIRST_YEAR
from forumlake.functions.times import utc_now
from forumlake.operators.unions import union_all
from forumlake.plans.journal import Journal
from forumlake.quality.keys import orphan_findings, primary_key_findings
from forumlake.quality.schema import check_schemas
from forumlake.quality.values import row_count_anomalies, velocity_outliers
from forumlake.session import map_concurrently
from forumlake.sources.dump import Dump
from forumlake.sources.schemas import DAILY_TABLES, DUMP_TABLES
from forumlake.sources.warehouse import Warehouse
from forumlake.tables import bronze, charts, gold, silver
from forumlake.tables.job import TableJob

LAYERS = ("bronze", "silver", "gold", "chart", "quality")

# Column summed as each table's control total, which lets operators quickly reconcile two builds.
CONTROL_COLUMNS = {
    "activation_rate": "activated_users",
    "engagement_velocity": "engagement_velocity_score",
    "cohort_chart_data": "total_users",
    "tag_bubble_data": "marker_size",
}

AfterWriteHook = Callable[[str], None]


@dataclass(frozen=True)
class RefreshPlan:
    """The parameters of a refresh and the jobs derived from them."""

    source: str
    chart_year: int
    as_of: datetime
    layers: tuple[str, ...] = LAYERS

    def stages(self, spark: SparkSession) -> list[list[TableJob]]:
        """Return the stages in order. Jobs within a stage run concurrently and depend only on earlier stages."""
        dump = Dump(spark, self.source)
        sources = tuple(DUMP_TABLES)
        stages = [
            [
                *bronze.build_jobs(dump),
                TableJob("dq_schema", "quality", (), lambda: check_schemas(dump)),
            ],
            [
                silver.fact_posts_job(),
                silver.dim_users_job(),
                TableJob(
                    "dq_null_keys",
                    "quality",
                    (),
                    lambda: primary_key_findings(dump.raw_tables()),
                ),
            ],
            [
                gold.activation_rate_job(),
                gold.engagement_velocity_job(as_of=self.as_of),
                TableJob(
                    "dq_orphans",
                    "quality",
                    sources,
                    lambda **tables: orphan_findings(tables),
                ),
            ],
            [
                charts.cohort_chart_job(self.chart_year),
                charts.tag_bubble_job(),
                TableJob(
                    "dq_velocity_outliers",
                    "quality",
                    ("engagement_velocity",),
                    velocity_outliers,
                ),
                TableJob(
                    "dq_rowcount_anomaly",
                    "quality",
                    DAILY_TABLES,
                    lambda **tables: row_count_anomalies(tables),
                ),
            ],
        ]
        return [[job for job in stage if job.layer in self.layers] for stage in stages]

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=str)

    @classmethod
    def from_json(cls, payload: str) -> Self:
        params = json.loads(payload)
        return cls(
            **params
            | {
                "as_of": datetime.fromisoformat(params["as_of"]),
                "layers": tuple(params["layers"]),
            }
        )


def refresh(
    source: str,
    warehouse: Warehouse,
    chart_year: int = FIRST_YEAR,
    as_of: datetime | None = None,
    layers: tuple[str, ...] = LAYERS,
    after_write: AfterWriteHook | None = None,
) -> DataFrame:
    """Rebuild every table in `layers` from the dump at `source` and return the `summarize_stored_tables` report.

    `as_of` defaults to now. `after_write` is called with each table's name once it is written; if it raises, the run
    fails with that table unfinished. Progress is logged to a `Journal` so that `resume_refresh` can continue.
    """
    plan = RefreshPlan(str(source), chart_year, as_of or utc_now(), tuple(layers))
    return _attempt(
        1, warehouse, Journal.begin(warehouse, plan.to_json()), set(), after_write
    )


def resume_refresh(
    warehouse: Warehouse, after_write: AfterWriteHook | None = None
) -> DataFrame:
    """Resume the latest refresh with its original parameters, skipping tables already marked finished."""
    journal = Journal.latest(warehouse, "refresh")
    events = journal.events().collect()
    attempt = max((event.attempt for event in events), default=0) + 1
    finished = {event.table_name for event in events if event.event == "finished"}
    return _attempt(attempt, warehouse, journal, finished, after_write)


def summarize_stored_tables(warehouse: Warehouse, jobs: list[TableJob]) -> DataFrame:
    """Return the layer, row count and control total of each job's table."""
    return union_all(
        warehouse.read(job.name).selectExpr(
            f"'{job.name}' AS table_name",
            f"'{job.layer}' AS layer",
            "count(*) AS row_count",
            f"sum(double({CONTROL_COLUMNS.get(job.name, 'NULL')})) AS control_total",
        )
        for job in jobs
    )


def _attempt(
    attempt: int,
    warehouse: Warehouse,
    journal: Journal,
    finished: set[str],
    after_write: AfterWriteHook | None,
) -> DataFrame:
    """Build the tables not in `finished`. If a job fails, the rest of its stage runs before the error is raised."""

    def build_table(job: TableJob) -> None:
        with journal.building(job.name, attempt):
            job.run(warehouse)
            if after_write:
                after_write(job.name)

    stages = RefreshPlan.from_json(journal.parameters()).stages(warehouse.spark)
    for stage in stages:
        map_concurrently(
            warehouse.spark,
            build_table,
            [job for job in stage if job.name not in finished],
        )
    return summarize_stored_tables(
        warehouse, [job for stage in stages for job in stage]
    )
