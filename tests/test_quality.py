"""Tests for data quality checks on handcrafted rows, with a focus on boundary conditions."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest

from forumlake.cli import main
from forumlake.quality import queries
from forumlake.quality.values import velocity_outliers
from forumlake.sources.literals import literal_table
from tests.dumps import arrow_table, data_file_mtimes, source_path, write_table


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def test_all_schema_drift_types_are_reported(spark, make_dump):
    source = make_dump()
    drifted_schema = {
        "ID": pa.int64(),
        "post_id": pa.int32(),
        "vote_type_id": pa.int8(),
        "creation_date": pa.timestamp("us", "UTC"),
        "user_id": pa.string(),
        "Device": pa.string(),
    }
    write_table(source_path(source, "votes"), pa.schema(drifted_schema).empty_table())
    findings = (
        queries.dq_schema(spark, source).filter("table_name = 'raw_votes'").collect()
    )
    assert {row.column_name: tuple(row[2:]) for row in findings} == {
        "id": ("int", "bigint", "widened"),
        "post_id": ("int", "int", "ok"),
        "vote_type_id": ("smallint", "tinyint", "mismatch"),
        "creation_date": ("timestamp", "timestamp", "ok"),
        "user_id": ("int", "string", "mismatch"),
        "bounty_amount": ("int", None, "missing"),
        "device": (None, "string", "unexpected"),
    }


def test_schema_drift_in_later_file_is_reported_with_its_column_names(spark, make_dump):
    source = make_dump(users=None)
    users = arrow_table("users", [])
    drifted_users = users.rename_columns({"user_location": "location"}).drop_columns(
        ["website_url", "up_votes"]
    )
    for file_index, table in enumerate(
        [users, drifted_users.append_column("up_votes", pa.array([], pa.string()))]
    ):
        write_table(source_path(source, "users") / f"{file_index}.parquet", table)
    findings = queries.dq_schema(spark, source).filter(
        "table_name = 'raw_users' AND status NOT IN ('ok', 'widened')"
    )
    assert {row.column_name: tuple(row[3:]) for row in findings.collect()} == {
        "about_me": ("binary", "mismatch"),
        "up_votes": ("string", "mismatch"),
        "website_url": (None, "missing"),
        "user_location": (None, "missing"),
        "location": ("string", "unexpected"),
    }


def test_daily_alerts_are_idempotent_and_reflect_late_arriving_files(
    make_dump, warehouse
):
    def write_batch(feed, day, **row):
        change = {
            "change_id": day,
            "batch_date": date(2012, 1, day),
            "changed_at": datetime(2012, 1, 1),
        } | row
        write_table(
            source_path(source, feed) / f"{day}.parquet", arrow_table(feed, [change])
        )

    def run_alerts():
        main(["alerts", "--source", source, "--schema", warehouse.schema])

    source = make_dump(user_changes=None, post_changes=None)
    write_batch("user_changes", 2, id=1)
    write_batch("post_changes", 2, id=1, owner_user_id=1)
    run_alerts()
    write_batch("post_changes", 5, id=1, owner_user_id=2)
    with pytest.raises(
        SystemExit, match="2012-01-05: missed_days, orphan_posts, user_rows"
    ):
        run_alerts()
    write_batch("user_changes", 5, id=2)
    mtimes_per_run = []
    for _ in range(2):
        with pytest.raises(SystemExit, match="2012-01-05: missed_days$"):
            run_alerts()
        mtimes_per_run.append(
            data_file_mtimes(warehouse.folder("daily_quality_alerts"))
        )
    assert (
        mtimes_per_run[0] == mtimes_per_run[1]
        and warehouse.read("daily_quality_alerts").count() == 12
    )


def test_rows_conflict_when_only_null_position_differs(spark, make_dump, any_size):
    links = [
        {"id": 1, "post_id": 7},
        {"id": 1, "related_post_id": 7},
        {"id": 2},
        {"id": 2},
        {"post_id": 1},
        {},
    ]
    findings = queries.dq_null_keys(spark, make_dump(postlinks=links))
    assert findings.filter("NOT passed").collect() == [
        ("raw_postlinks", 6, 2, 2, 1, False)
    ]


def test_conflicts_are_detected_regardless_of_duplicate_count(
    spark, make_dump, any_size
):
    post_ids_by_link = {
        1: [7, 7, 8],
        2: [7],
        3: [7, 7],
        200: [7, 7, 7],
        201: [7],
        300: [7, 7, 7, 8],
        301: [7],
    }
    links = [
        {"id": link_id, "post_id": post_id}
        for link_id, post_ids in post_ids_by_link.items()
        for post_id in post_ids
    ]
    findings = queries.dq_null_keys(spark, make_dump(postlinks=links))
    assert findings.filter("NOT passed").collect() == [
        ("raw_postlinks", 15, 0, 8, 2, False)
    ]


def test_score_at_exactly_three_stddevs_is_not_an_outlier(spark):
    def get_outliers(scores):
        df = literal_table(
            spark,
            enumerate(scores),
            "question_id bigint, engagement_velocity_score double",
        )
        return [
            row.engagement_velocity_score for row in velocity_outliers(df).collect()
        ]

    assert get_outliers([0.1] * 9 + [0.7]) == []
    assert get_outliers([0.1] * 10 + [0.7]) == [0.7]
    assert get_outliers([0.7] * 10 + [0.1]) == []
    assert get_outliers([0.1] * 10) == []


def test_daily_row_count_at_exactly_three_stddevs_is_not_an_anomaly(spark, make_dump):
    def build_rows(daily_counts):
        days = [
            datetime(2010, 1, 1) + timedelta(days=2 * day)
            for day, n in enumerate(daily_counts)
            for _ in range(n)
        ]
        return [{"id": row_id, "creation_date": day} for row_id, day in enumerate(days)]

    source = make_dump(
        votes=build_rows([1, 3, 1, 3, 5]), comments=build_rows([1, 3, 1, 3, 6])
    )
    last_days = (
        queries.dq_rowcount_anomaly(spark, source).filter("row_count > 3").collect()
    )
    assert {row.table_name: tuple(row[3:]) for row in last_days} == {
        "raw_votes": (2.0, 1.0, False, 1),
        "raw_comments": (2.0, 1.0, True, 1),
    }
