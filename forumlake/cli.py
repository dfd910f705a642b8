"""Load and analyse the dump of a question-and-answer community."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from forumlake.defaults import FIRST_YEAR
from forumlake.directory import all_queries
from forumlake.plans import backfill, daily, refresh
from forumlake.plans.journal import Journal
from forumlake.plans.releases import ReleaseManager
from forumlake.quality import alerts
from forumlake.session import build_session
from forumlake.sources.dump import BATCH_BYTES, Dump, SchemaError
from forumlake.sources.lookups import post_types, with_post_type
from forumlake.sources.schemas import DUMP_TABLES
from forumlake.sources.warehouse import Warehouse, dropping_temporary_warehouses
from forumlake.streaming import activation, engagement, ingest
from forumlake.tables import bronze, charts, gold, silver, tags, views
from forumlake.tables.job import TableJob
from forumlake.tables.versioned import TARGET_FILE_BYTES, VersionedTable
from forumlake.users.activity import ACTIVATION_DAYS, union_activities

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 50

TABLE_JOBS: dict[str, Callable[[str, Arguments], TableJob]] = {
    "fact_posts": lambda name, _: silver.fact_posts_job(name),
    "dim_users": lambda name, _: silver.dim_users_job(name),
    "post_tags": lambda name, _: tags.post_tags_job(name),
    "tags": lambda name, _: tags.tags_job(name),
    "activation_rate": lambda name, args: gold.activation_rate_job(name, args.days),
    "engagement_velocity": lambda name, args: gold.engagement_velocity_job(
        name, args.as_of
    ),
    "revision_metrics": lambda name, _: gold.revision_metrics_job(name),
    "cohort_chart_data": lambda name, args: charts.cohort_chart_job(
        args.chart_year, name
    ),
    "tag_bubble_data": lambda name, _: charts.tag_bubble_job(name),
}
STREAMED_TABLES = (
    "votes",
    "fact_posts",
    "live_activation_rate",
    "tag_activity",
    "trending_posts",
    "fast_answers",
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command is _list:
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forumlake").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        SchemaError,
    ) as error:
        raise SystemExit(f"forumlake: {error}") from error
    if result is not None:
        result.show(MAX_DISPLAY_ROWS)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild bronze, silver, gold and chart tables from a dump, and store the quality checks."""
    return refresh.refresh(
        args.source, _warehouse(spark, args), args.chart_year, args.as_of
    )


def _resume(spark: SparkSession, args: Arguments) -> DataFrame:
    """Continue a stopped refresh, keeping its finished tables."""
    return refresh.resume_refresh(_warehouse(spark, args))


def _status(spark: SparkSession, args: Arguments) -> None:
    """Show how the last run went and what its checks found; exit with an error if either calls for an alert."""
    warehouse = _warehouse(spark, args)
    journal = Journal.latest(warehouse)
    released_as_of = (
        warehouse.exists("activation_rate")
        and ReleaseManager(warehouse, "activation_rate").visible_as_of()
    )
    as_of = (
        args.as_of
        or released_as_of
        or datetime.fromisoformat(json.loads(journal.parameters())["as_of"])
    )
    status = journal.status()
    findings = alerts.summarize_stored_findings(warehouse, as_of)
    status.orderBy("started_at", "table_name").show(MAX_DISPLAY_ROWS, truncate=60)
    findings.orderBy("check_name", "subject").show(MAX_DISPLAY_ROWS)
    raised = status.filter("alert IS NOT NULL").select("table_name", "alert").collect()
    raised += findings.filter("alert").select("subject", "check_name").collect()
    if raised:
        raise SystemExit(
            ", ".join(f"{subject}: {alert}" for subject, alert in sorted(raised))
        )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL statement on the tables of the warehouse."""
    warehouse = _warehouse(spark, args)
    if not args.camel_case:
        return warehouse.sql(args.statement)
    renamed = Warehouse(
        spark, f"{warehouse.schema}_camel_case", f"{warehouse.location}/_views"
    )
    views.create_camel_case_views(warehouse, renamed)
    return renamed.sql(args.statement)


def _bronze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the bronze tables with all years of a dump, or with one."""
    warehouse = _warehouse(spark, args)
    bronze.load_all(Dump(spark, args.source), warehouse, args.year, args.declared_types)
    return bronze.profile_tables(warehouse)


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild one silver, gold or chart table from the stored tables before it."""
    return TABLE_JOBS[args.table](args.name or args.table, args).run(
        _warehouse(spark, args)
    )


def _daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Take in the pending deliveries, bring silver, gold and charts up to date, and store the quality checks."""
    warehouse = _warehouse(spark, args)
    daily.daily_refresh(warehouse, Dump(spark, args.source), args.chart_year)
    return charts.sort_by_month(daily.compare_with_previous_activation(warehouse))


def _alerts(spark: SparkSession, args: Arguments) -> None:
    """Store the findings of each day's deliveries, and exit with an error if the latest day raised an alert."""
    tables = Dump(spark, args.source).read_many(
        "users", "posts", "user_changes", "post_changes"
    )
    findings = alerts.run_batch_checks(_warehouse(spark, args), *tables)
    runs = alerts.run_status(findings).orderBy("batch_date", ascending=False)
    runs.show(MAX_DISPLAY_ROWS, truncate=False)
    if (latest := runs.first()) and latest.alerts:
        raise SystemExit(f"{latest.batch_date}: {', '.join(latest.alerts)}")


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fold the merged deliveries of a silver table into few large files."""
    table = VersionedTable(_warehouse(spark, args), args.table)
    table.compact(args.target_bytes)
    return table.storage()


def _rollback(spark: SparkSession, args: Arguments) -> DataFrame:
    """Return a gold table to its release before the current one."""
    releases = ReleaseManager(_warehouse(spark, args), args.table)
    releases.roll_back()
    return releases.attempts().orderBy("attempt", ascending=False)


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List the folders that earlier runs wrote and no table reads any more. Ask while no load is running."""
    for folder in _warehouse(spark, args).unused_folders():
        print(folder)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Reload one year of a bronze table and leave the other years alone."""
    backfill.backfill_year(
        Dump(spark, args.source), _warehouse(spark, args), args.table, args.year
    )


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a table up to date with the files that have arrived since the last call."""
    dump = Dump(spark, args.source)
    warehouse = _warehouse(spark, args)

    def arriving(name: str) -> DataFrame:
        return dump.stream(name, args.batch_bytes)

    match args.table:
        case "votes":
            return ingest.ingest_once(arriving("votes"), warehouse, args.table)
        case "fact_posts":
            changes = with_post_type(arriving("post_changes"), post_types(spark))
            return ingest.merge_changes(changes, VersionedTable(warehouse, args.table))
        case "live_activation_rate":
            activity = union_activities(
                arriving("posts"), arriving("comments"), arriving("votes")
            )
            return activation.track_activation(dump.read("users"), activity, warehouse)
        case "tag_activity":
            return engagement.track_tag_activity(
                arriving("comments"), dump.read("posts"), warehouse
            )
        case "trending_posts":
            return engagement.track_trending_posts(arriving("votes"), warehouse)
        case _:
            return engagement.track_fast_answers(arriving("posts"), warehouse)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made queries on a dump."""
    query = all_queries()[args.name]
    if args.as_of and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} takes no --as-of")
    with dropping_temporary_warehouses(spark):
        result = query(
            spark, args.source, **({"as_of": args.as_of} if args.as_of else {})
        )
        if args.output is None:
            result.show(MAX_DISPLAY_ROWS)
        else:
            result.write.parquet(args.output)


def _list() -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.schema, args.location)


def _parser() -> argparse.ArgumentParser:
    source, target, timed, charted = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument("--source", required=True, help="path or URL of the dump")
    target.add_argument(
        "--schema",
        default="forum",
        help="catalog schema of the warehouse (default: %(default)s)",
    )
    target.add_argument(
        "--location",
        help="absolute path or URL of the schema, if the catalog doesn't know it yet",
    )
    timed.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="UTC time at which ages are measured",
    )
    charted.add_argument(
        "--chart-year", type=int, default=FIRST_YEAR, help="year of the cohort chart"
    )

    parser = argparse.ArgumentParser(prog="forumlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_refresh, source, target, timed, charted)
    add(_resume, target)
    add(_status, target, timed)
    add(_daily, source, target, charted)
    add(_alerts, source, target)
    add(_rollback, target).add_argument(
        "table", help="a gold table that the daily job has published"
    )
    add(_unused, target)

    compact = add(_compact, target)
    compact.add_argument("table", choices=daily.MERGED_FEEDS)
    compact.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of the new files",
    )

    sql = add(_sql, target)
    sql.add_argument(
        "statement", help="tables need no prefix, and parquet.`PATH` reads files"
    )
    sql.add_argument(
        "--camel-case",
        action="store_true",
        help="spell the dump's columns like OwnerUserId",
    )

    load = add(_bronze, source, target)
    load.add_argument(
        "--year",
        type=int,
        help="load only this year of posts, comments, votes and history",
    )
    load.add_argument(
        "--declared-types",
        action="store_true",
        help="use the declared types, not those of the files",
    )

    build = add(_build, target, timed, charted)
    build.add_argument("table", choices=TABLE_JOBS)
    build.add_argument("--name", help="store the table under this name")
    build.add_argument(
        "--days",
        type=int,
        default=ACTIVATION_DAYS,
        help="activation window (default: %(default)s)",
    )

    reload = add(_backfill, source, target)
    reload.add_argument(
        "table",
        choices=[
            name for name, table in DUMP_TABLES.items() if not table.time_in_nanos
        ],
    )
    reload.add_argument("year", type=int)

    stream = add(_stream, source, target)
    stream.add_argument("table", choices=STREAMED_TABLES)
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="most input per micro-batch",
    )

    query = add(_query, source, timed)
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder, and show nothing",
    )

    add(_list)
    return parser
