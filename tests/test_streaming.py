"""Streaming jobs must match the batch result regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from forumlake.sources.dump import Dump
from forumlake.sources.literals import literal_table
from forumlake.sources.scratch import unique_name
from forumlake.sources.warehouse import Warehouse
from forumlake.specification import load_query_sql
from forumlake.streaming import activation, engagement, ingest, queries
from forumlake.streaming.micro_batches import DateRanges
from forumlake.tables.versioned import VersionedTable
from forumlake.users.activity import union_activities
from tests.compare import assert_matches_sql, open_dump
from tests.dumps import (
    arrow_table,
    data_file_mtimes,
    generate_edge_case_tables,
    source_path,
    write_table,
)

STREAMED_TABLES = ("posts", "comments", "votes", "post_changes")


def ingest_votes(arriving, _, warehouse):
    return ingest.ingest_once(arriving.stream("votes"), warehouse, "result")


def merge_posts(arriving, at_rest, warehouse):
    table = VersionedTable(warehouse, "result")
    if not warehouse.exists("result"):
        table.start(at_rest.read("posts"))
    return ingest.merge_changes(arriving.stream("post_changes"), table)


def track_activation(arriving, at_rest, warehouse):
    activity_df = union_activities(
        arriving.stream("posts"), arriving.stream("comments"), arriving.stream("votes")
    )
    return activation.track_activation(
        at_rest.read("users"), activity_df, warehouse, "result"
    )


def track_tags(arriving, at_rest, warehouse):
    return engagement.track_tag_activity(
        arriving.stream("comments"), at_rest.read("posts"), warehouse, "result"
    )


def track_trends(arriving, _, warehouse):
    return engagement.track_trending_posts(
        arriving.stream("votes"), warehouse, "result"
    )


def track_answers(arriving, _, warehouse):
    return engagement.track_fast_answers(arriving.stream("posts"), warehouse, "result")


class FailAfterPublish(Warehouse):
    """Warehouse that forces a micro-batch replay by failing after the write but before Spark commits the batch."""

    def replace(self, table, df):
        stored_df = super().replace(table, df)
        self.stop_at(table)
        return stored_df

    def adopt(self, table, *args):
        super().adopt(table, *args)
        self.stop_at(table)

    def replace_partitions(self, table, df, partition_values):
        super().replace_partitions(table, df, partition_values)
        self.stop_at(table)

    def stop_at(self, table):
        if table in ("result", "result_deltas"):
            raise InterruptedError("planned stop")


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (ingest_votes, queries.stream_votes_ingest),
        (merge_posts, queries.stream_posts_upsert),
        (track_activation, queries.stream_activation_rate),
        (track_tags, queries.stream_tag_activity),
        (track_trends, queries.stream_trending_posts),
        (track_answers, queries.stream_fast_answers),
    ],
)
def test_stream_matches_batch_despite_late_rows_duplicates_restarts_and_replays(
    spark, odd_dump, tmp_path, warehouse, job, query
):
    rng = random.Random(0)
    tables = generate_edge_case_tables(seed=1)

    def assign_batch(row):
        """Randomly assign a row to batch 0 or 1. Rows dated 2009-01-01 may instead arrive late, in batch 2."""
        return rng.randrange(
            3 if str(row["creation_date"]).startswith("2009-01-01") else 2
        )

    batch_assignments = {
        name: [(assign_batch(row), row) for row in tables[name]]
        for name in STREAMED_TABLES
    }

    def write_batch(batch_id):
        for name in STREAMED_TABLES:
            rows = [
                row
                for assigned_batch, row in batch_assignments[name]
                if assigned_batch == batch_id
            ]
            write_table(
                source_path(tmp_path, name) / f"wave-{batch_id}.parquet",
                arrow_table(name, rows),
            )

    def run_job(warehouse_cls=Warehouse):
        return job(
            Dump(spark, tmp_path),
            Dump(spark, odd_dump),
            warehouse_cls(spark, unique_name("run"), warehouse.location),
        )

    write_batch(0)
    run_job()
    write_batch(1)
    with pytest.raises(StreamingQueryException, match="planned stop"):
        run_job(FailAfterPublish)
    write_batch(2)
    result_df = run_job()

    columns = [
        name
        for name, *_ in open_dump(odd_dump).execute(load_query_sql(query)).description
    ]
    assert_matches_sql(result_df.select(columns), odd_dump, load_query_sql(query))


@pytest.mark.parametrize("job", [track_activation, track_tags, track_trends])
def test_single_day_batch_does_not_read_or_write_other_month_partitions(
    spark, make_dump, tmp_path, warehouse, job
):
    days = [datetime(2010, 1, 15), datetime(2010, 6, 15)]
    users = [{"id": day.month, "creation_date": day} for day in days]
    at_rest = Dump(
        spark,
        make_dump(users=users, posts=[{"id": 1, "post_type_id": "1", "tags": "a"}]),
    )

    def process_day(day):
        rows = [
            {
                "id": 10 * day.month + n,
                "post_id": 1,
                "user_id": day.month,
                "creation_date": day,
            }
            for n in range(5)
        ]
        for name, table_rows in {
            "posts": [],
            "comments": rows,
            "votes": [row | {"vote_type_id": 2} for row in rows],
        }.items():
            write_table(
                source_path(tmp_path, name) / f"{day.month}.parquet",
                arrow_table(name, table_rows),
            )
        return job(Dump(spark, tmp_path), at_rest, warehouse)

    def get_january_mtimes():
        return {
            name: mtime
            for name, mtime in data_file_mtimes(warehouse.location).items()
            if "=201001" in name
        }

    process_day(days[0])
    # Temporarily corrupt the January files so that any attempt to read them fails.
    original_contents = {
        path: path.read_bytes()
        for path in (
            Path(warehouse.location[5:], name) for name in get_january_mtimes()
        )
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    mtimes_before = get_january_mtimes()
    result_df = process_day(days[1])
    assert mtimes_before and get_january_mtimes() == mtimes_before
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert result_df.count() == (14 if job is track_trends else 2)


def test_stream_starts_on_empty_source_and_incrementally_ingests_files_of_any_age(
    spark, tmp_path, warehouse
):
    folder = source_path(tmp_path, "votes")
    folder.mkdir()

    def ingest_and_get_ids():
        votes_df = ingest.ingest_once(
            Dump(spark, tmp_path).stream("votes", batch_bytes=1), warehouse, "votes"
        )
        return sorted(row.id for row in votes_df.collect())

    assert ingest_and_get_ids() == []
    for vote_id in (1, 2):
        write_table(
            folder / f"{vote_id}.parquet",
            arrow_table("votes", [{"id": vote_id}, {"id": 1}]),
        )
    assert ingest_and_get_ids() == [1, 2]
    write_table(folder / "old.parquet", arrow_table("votes", [{"id": 3}]))
    os.utime(folder / "old.parquet", (1e9, 1e9))
    assert ingest_and_get_ids() == [1, 2, 3]


def test_late_row_does_not_add_intervening_days_to_date_ranges(spark):
    days = [date(2008, 1, 1), date(2011, 5, 30), date(2011, 5, 31), date(2011, 6, 1)]
    date_ranges = DateRanges.of(
        literal_table(spark, [(day,) for day in days], "day date"), "day"
    )
    assert date_ranges.runs == ((days[0], days[0]), (days[1], days[3]))
    assert date_ranges.widened(before=1).months == {200712, 200801, 201105, 201106}
    assert DateRanges.covering([(date.min, date.max)]).widened(1, 1).runs == (
        (date.min, date.max),
    )


def test_reinitialized_table_replays_all_changes(spark, make_dump, warehouse):
    change = {
        "id": 1,
        "score": 9,
        "change_id": 1,
        "batch_date": date(2012, 1, 2),
        "changed_at": datetime(2012, 1, 1),
    }
    dump = Dump(spark, make_dump(posts=[{"id": 1, "score": 0}], post_changes=[change]))
    table = VersionedTable(warehouse, "posts")
    for _ in range(2):
        table.start(dump.read("posts"))
        assert (
            ingest.merge_changes(dump.stream("post_changes"), table).first().score == 9
        )
