"""Tests for full and daily refreshes of a persistent warehouse."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from forumlake.cli import main
from forumlake.defaults import AS_OF
from forumlake.directory import all_queries
from forumlake.plans import daily, refresh
from forumlake.plans.inbox import Inbox
from forumlake.plans.journal import Journal
from forumlake.plans.releases import ReleaseManager
from forumlake.sources import files
from forumlake.sources.dump import Dump
from forumlake.sources.scratch import unique_name
from forumlake.sources.warehouse import Warehouse
from forumlake.specification import load_query_sql
from forumlake.tables import gold
from forumlake.tables.versioned import METADATA_COLUMNS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.dumps import arrow_table, data_file_mtimes, source_path, write_table

SQL_BY_QUERY = {name: load_query_sql(query) for name, query in all_queries().items()}
SILVER_TABLES = ["fact_posts", "dim_users"]
DERIVED_TABLES = [
    "activation_rate",
    "engagement_velocity",
    "cohort_chart_data",
    "tag_bubble_data",
]
DQ_CHECKS = [
    "dq_schema",
    "dq_null_keys",
    "dq_orphans",
    "dq_velocity_outliers",
    "dq_rowcount_anomaly",
]


def stop(*_, **__):
    raise InterruptedError


def test_interrupted_refresh_resumes_from_files_and_is_idempotent(
    spark, odd_dump, warehouse
):
    with pytest.raises(InterruptedError):
        refresh.refresh(
            odd_dump,
            warehouse,
            as_of=AS_OF,
            after_write=lambda table: table == "dim_users" and stop(),
        )
    assert not warehouse.exists("activation_rate")
    (failure,) = (
        Journal.latest(warehouse).status().filter("alert IS NOT NULL").collect()
    )
    assert (failure.table_name, failure.alert) == (
        "dim_users",
        "failed",
    ) and "InterruptedError" in failure.error
    with pytest.raises(SystemExit, match="dim_users: failed"):
        main(["status", "--schema", warehouse.schema])
    mtimes_before = {
        table: data_file_mtimes(warehouse.folder(table))
        for table in ("posts", "fact_posts_base", "dim_users_base")
    }

    reopened = Warehouse(spark, unique_name("reopened"), warehouse.location)
    summary = refresh.resume_refresh(reopened).collect()
    assert [
        table
        for table in mtimes_before
        if data_file_mtimes(reopened.folder(table)) != mtimes_before[table]
    ] == ["dim_users_base"]
    for table in SILVER_TABLES + DERIVED_TABLES + DQ_CHECKS:
        assert_matches_sql(
            reopened.read(table).drop(*METADATA_COLUMNS), odd_dump, SQL_BY_QUERY[table]
        )

    for thresholds, expected_alert in [
        ({}, None),
        ({"slow_table": timedelta()}, "slow"),
        ({"deadline": timedelta()}, "late"),
    ]:
        status_df = Journal.latest(reopened).status(**thresholds)
        assert status_df.select("state", "alert").distinct().collect() == [
            ("finished", expected_alert)
        ]

    assert_same_rows(
        refresh.refresh(odd_dump, reopened, as_of=AS_OF).collect(), summary
    )
    assert {
        tuple(row[1:]) for row in Journal.latest(reopened).build_history().collect()
    } == {(1, 1)}


def test_journal_ignores_truncated_event(spark, warehouse):
    journal = Journal.begin(warehouse, "{}")
    assert journal.events().isEmpty()
    journal.record(1, "posts", "started")
    files.write_text(
        spark,
        f"{journal.folder}/cut.json",
        '{"attempt": 1, "table_name": "posts", "event": "finished", ',
    )
    assert journal.build_history().collect() == [("posts", None, 1)]


def test_resume_raises_without_previous_refresh(warehouse):
    with pytest.raises(FileNotFoundError, match="no refresh"):
        refresh.resume_refresh(warehouse)


def test_daily_refresh_reverts_activation_and_recovers_from_interruption(
    spark, make_dump, warehouse, monkeypatch
):
    signup_time = datetime(2011, 12, 31, 2)
    question = {
        "id": 1,
        "post_type_id": "1",
        "creation_date": signup_time,
        "owner_user_id": 1,
        "view_count": 22,
    }
    change_fields = {"change_id": 1, "changed_at": AS_OF}
    ownerless_question = question | {"owner_user_id": None, "view_count": 720}
    source = make_dump(
        users=[{"id": 1, "creation_date": signup_time}],
        posts=[question],
        post_changes=[
            change_fields | ownerless_question | {"batch_date": date(2012, 1, 2)}
        ],
        user_changes=[
            change_fields
            | {"batch_date": date(2012, 1, 3), "id": 2, "creation_date": AS_OF}
        ],
    )
    dump = Dump(spark, source)
    refresh.refresh(source, warehouse, as_of=AS_OF, layers=("bronze", "silver", "gold"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Inbox, "record", stop)
        daily.daily_refresh(warehouse, dump, layers=["gold"])
    assert daily.daily_refresh(warehouse, dump, layers=["gold"]) == [
        date(2012, 1, 2),
        date(2012, 1, 3),
    ]
    assert daily.daily_refresh(warehouse, dump, layers=["gold"]) == []

    expected_cohorts = [
        (date(2011, 12, 1), 1, 0, 0.0, 1, 1),
        (date(2012, 1, 1), 1, 0, 0.0, 0, 0),
    ]
    assert_same_rows(
        daily.compare_with_previous_activation(warehouse).collect(), expected_cohorts
    )
    assert warehouse.read("fact_posts").first().post_type == "Question"
    velocity = warehouse.read("engagement_velocity").first()
    assert (velocity.hours_old, velocity.engagement_velocity_score) == (72.0, 10.0)

    current_velocity = (
        gold.engagement_velocity_job("velocity_now").run(warehouse).first()
    )
    assert current_velocity.hours_old > 10 * 365 * 24


def test_daily_refresh_builds_missing_gold_table(spark, make_dump, warehouse):
    new_user = {
        "id": 1,
        "creation_date": AS_OF,
        "change_id": 1,
        "changed_at": AS_OF,
        "batch_date": date(2012, 1, 2),
    }
    source = make_dump(user_changes=[new_user])
    refresh.refresh(source, warehouse, layers=("bronze", "silver"))
    daily.daily_refresh(warehouse, Dump(spark, source), layers=["gold"])
    assert warehouse.read("activation_rate").collect() == [
        (date(2012, 1, 1), 1, 0, 0.0)
    ]


def test_daily_job_appends_files_once_updates_charts_and_reports_outage(
    make_dump, warehouse, monkeypatch
):
    yesterday = datetime(2012, 1, 1, 2)
    change_fields = {
        "change_id": 1,
        "changed_at": yesterday,
        "batch_date": date(2012, 1, 2),
        "creation_date": yesterday,
    }
    source = make_dump(
        user_changes=[change_fields | {"id": 1}],
        post_changes=[
            change_fields
            | {"id": 1, "post_type_id": "1", "tags": "a", "view_count": 48}
        ],
        votes=[{"id": 1, "creation_date": datetime(2011, 12, 31)}],
        daily_comments=[{"id": 1, "user_id": 1, "creation_date": yesterday}] * 2,
        daily_votes=None,
    )

    def run_cli(*args):
        main([*args, "--schema", warehouse.schema])

    refresh.refresh(source, warehouse, as_of=AS_OF, layers=("bronze", "silver"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "adopt", stop)
        run_cli("daily", "--source", source)
    run_cli("daily", "--source", source, "--chart-year", "2012")
    assert warehouse.read("cohort_chart_data").collect() == [
        (date(2012, 1, 1), 1, 100.0)
    ]
    assert warehouse.read("tag_bubble_data").select(
        "tag", "avg_engagement_velocity_score"
    ).collect() == [("a", 2.0)]
    with pytest.raises(SystemExit, match="^raw_votes: outage$"):
        run_cli("status")

    write_table(
        source_path(source, "daily_votes"),
        arrow_table("votes", [{"id": 2, "creation_date": yesterday}]),
    )
    run_cli("daily", "--source", source)
    run_cli("status")
    assert warehouse.read("comments").count() == warehouse.read("votes").count() == 2


def test_daily_job_loads_nothing_when_input_file_is_missing_column(
    spark, make_dump, warehouse
):
    source = make_dump(daily_comments=[{"id": 1}])
    write_table(
        source_path(source, "daily_votes"),
        arrow_table("votes", [{"id": 1}]).drop_columns("post_id"),
    )
    refresh.refresh(source, warehouse, layers=("bronze", "silver"))
    with pytest.raises(SystemExit, match="lacks the columns post_id"):
        main(["daily", "--source", source, "--schema", warehouse.schema])
    assert warehouse.read("comments").isEmpty()
    with pytest.raises(SystemExit, match="deliveries: failed"):
        main(["status", "--schema", warehouse.schema])


def test_release_survives_failed_publish_and_is_restored_by_rollback(spark, warehouse):
    releases = ReleaseManager(warehouse, "things")
    as_of_dates = [AS_OF + timedelta(offset) for offset in range(3)]
    releases.publish(spark.range(1), as_of_dates[0])
    with pytest.raises(SparkRuntimeException, match="planned"):
        releases.publish(
            spark.range(9).selectExpr("if(id = 8, raise_error('planned'), id) AS id"),
            as_of_dates[1],
        )
    assert (warehouse.read("things").count(), releases.visible_as_of()) == (
        1,
        as_of_dates[0],
    )

    reopened = Warehouse(spark, unique_name("reopened"), warehouse.location)
    ReleaseManager(reopened, "things", slow=timedelta()).publish(
        spark.range(3), as_of_dates[2]
    )
    assert reopened.read("things").count() == 3
    main(["rollback", "things", "--schema", reopened.schema])
    assert (reopened.read("things").count(), releases.visible_as_of()) == (
        1,
        as_of_dates[0],
    )
    assert releases.attempts().orderBy("attempt").select(
        "as_of", "outcome", "alert"
    ).collect() == [
        (as_of_dates[0], "published", None),
        (as_of_dates[1], "failed", "failed"),
        (as_of_dates[2], "published", "slow"),
        (as_of_dates[0], "rolled_back", None),
    ]
    with pytest.raises(FileNotFoundError, match="no earlier release"):
        releases.roll_back()
