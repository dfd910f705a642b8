"""Tests for merging daily batches: ordering, idempotency, recovery and which files a merge may modify."""

import random
from datetime import date, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from forumlake.plans import backfill, daily, queries
from forumlake.plans.inbox import Inbox
from forumlake.sources.dump import Dump
from forumlake.sources.layouts import TableDirectory
from forumlake.sources.scratch import unique_name
from forumlake.sources.warehouse import Warehouse
from forumlake.specification import with_shared_terms
from forumlake.tables.versioned import VersionedTable
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.dumps import arrow_table, data_file_mtimes, source_path, write_table

FEED = "post_changes"


def post(post_id, year, title="start"):
    return {
        "id": post_id,
        "creation_date": year and datetime(year, 6, 1),
        "title": title,
    }


def change(change_id, day, hour, row):
    return {
        "change_id": change_id,
        "batch_date": date(2012, 1, day),
        "changed_at": datetime(2012, 1, 1, hour),
    } | row


INITIAL_ROWS = [post(1, 2008), post(2, 2009), post(3, 2013), post(4, None)]
CHANGES = [
    change(1, 2, 9, post(2, 2009, "newest")),
    change(2, 2, 5, post(3, 2010, "moved")),
    change(3, 2, 5, post(None, 2008, "no id")),
    change(3, 2, 5, post(None, 2008, "no id")),
    change(4, 3, 1, post(2, 2008, "late")),
    change(5, 3, 5, post(5, 2010, "loses the tie")),
    change(6, 3, 5, post(5, 2010, "wins the tie")),
    change(7, 4, 5, post(4, 2009, None)),
    change(8, 4, 6, post(5, 2011, "still new")),
]
EXPECTED_MERGED_ROWS = [
    (1, "start", 2008, None, "kept"),
    (2, "newest", 2009, 1, "updated"),
    (3, "moved", 2010, 2, "updated"),
    (4, None, 2009, 7, "updated"),
    (5, "still new", 2011, 8, "inserted"),
]


@pytest.fixture(params=["plain", "bucketed"])
def started(request, spark, make_dump, warehouse):
    if request.param == "bucketed":
        request.getfixturevalue("as_if_huge")
    dump = Dump(spark, make_dump(posts=INITIAL_ROWS, post_changes=None))
    table = VersionedTable(warehouse, "posts")
    write_change_batch(dump, "first", CHANGES)
    table.start(dump.read("posts"))
    assert bool(warehouse.layout(table.base_name).buckets) == (
        request.param == "bucketed"
    )
    return table, dump


def write_change_batch(dump, name, changes):
    write_table(
        source_path(dump.root, FEED) / f"{name}.parquet", arrow_table(FEED, changes)
    )


def assert_merged(table):
    assert_same_rows(
        table.read()
        .select("id", "title", "creation_year", "change_id", "row_state")
        .collect(),
        EXPECTED_MERGED_ROWS,
    )
    assert [
        row.title for row in table.warehouse.read(table.quarantine_name).collect()
    ] == ["no id"]


def stored_files(table):
    return {
        path: mtime
        for path, mtime in data_file_mtimes(table.warehouse.location).items()
        if "quarantine" not in path
    }


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize(
    "apply", [daily.apply_each_batch, daily.apply_batches_together]
)
def test_merge_keeps_latest_change_without_rewriting_files(
    spark, started, warehouse, apply
):
    table, dump = started
    files_before = stored_files(table)
    assert [batch.day for batch in apply(table, dump, FEED)] == [2, 3, 4]
    assert_merged(table)
    assert_merged(
        VersionedTable(
            Warehouse(spark, unique_name("reopened"), warehouse.location), "posts"
        )
    )
    files_after = stored_files(table)
    assert files_before.items() <= files_after.items() and not [
        path for path in files_after.keys() - files_before if "=2008" in path
    ]

    assert apply(table, dump, FEED) == []
    table.merge(dump.read(FEED))
    table.quarantine(dump.read(FEED))
    assert_merged(table)
    assert stored_files(table) == files_after


def test_late_file_for_processed_date_is_applied_once(started):
    table, dump = started
    daily.apply_each_batch(table, dump, FEED)
    write_change_batch(dump, "late", [change(9, 2, 1, post(6, 2008, "late file"))])
    assert daily.apply_each_batch(table, dump, FEED) == [date(2012, 1, 2)]
    assert daily.apply_each_batch(table, dump, FEED) == []
    assert table.read().filter("id = 6").select("title").collect() == [("late file",)]


def test_interrupted_run_resumes_from_first_incomplete_batch(started, monkeypatch):
    (table, dump), original_record = started, Inbox.record

    def fail_on_day_three(inbox, batches, is_complete):
        return (
            stop()
            if batches == [date(2012, 1, 3)]
            else original_record(inbox, batches, is_complete)
        )

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Inbox, "record", fail_on_day_three)
        daily.apply_each_batch(table, dump, FEED)
    assert [batch.day for batch in daily.apply_each_batch(table, dump, FEED)] == [3, 4]
    assert_merged(table)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, make_dump, warehouse):
    @udf("boolean")
    def fail_first_attempt(post_id):
        if post_id == 4 and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("planned failure")
        return True

    posts, changes = Dump(
        spark, make_dump(posts=INITIAL_ROWS, post_changes=CHANGES)
    ).read_many("posts", FEED)
    table = VersionedTable(warehouse, "posts")
    table.start(posts.filter(fail_first_attempt("id")))
    table.merge(changes.filter(fail_first_attempt("id")))
    table.quarantine(changes.filter(fail_first_attempt("id")))
    assert_merged(table)


def test_small_batch_has_low_write_amplification_and_read_avoids_base_shuffle(
    spark, make_dump, warehouse, as_if_huge
):
    rng = random.Random(0)
    rows = [
        post(post_id, 2008 + post_id % 4) | {"body": rng.randbytes(500).hex()}
        for post_id in range(4000)
    ]
    dump = Dump(spark, make_dump(posts=rows, post_changes=CHANGES))
    table = VersionedTable(warehouse, "posts")
    table.start(dump.read("posts"))
    initial_bytes = table.storage().agg(F.sum("bytes")).first()[0]
    daily.apply_each_batch(table, dump, FEED)
    assert table.storage().agg(F.sum("bytes")).first()[0] < 1.03 * initial_bytes
    plan_above_scan, base_scan, _ = get_physical_plan(table.read()).partition(
        table.base_name
    )
    assert base_scan and "Exchange" not in plan_above_scan


def test_compaction_drops_superseded_rows_and_limits_file_count(started, warehouse):
    table, dump = started
    unchanged_files = {
        path: mtime for path, mtime in stored_files(table).items() if "=2008" in path
    }
    daily.apply_each_batch(table, dump, FEED)
    assert table.compact() == {2009, 2010, 2011, 2013, None}
    assert_merged(table)
    storage = table.storage().collect()
    files = stored_files(table)
    assert {row.creation_year: row.stored_rows for row in storage} == {
        2008: 1,
        2009: 2,
        2010: 1,
        2011: 1,
    }
    assert max(row.files for row in storage) <= (
        warehouse.layout(table.base_name).buckets or 1
    )
    assert (
        len(files) == sum(row.files for row in storage)
        and unchanged_files.items() <= files.items()
    )

    assert table.compact() == set() and stored_files(table) == files
    write_change_batch(
        dump, "late", [change(9, 5, 8, post(2, 2008, "older than the stored change"))]
    )
    daily.apply_each_batch(table, dump, FEED)
    assert_merged(table)


@pytest.mark.parametrize(
    ("owner", "step"),
    [(TableDirectory, "record"), (Warehouse, "_refresh"), (Warehouse, "create")],
)
def test_interrupted_compaction_leaves_table_consistent(
    spark, make_dump, warehouse, monkeypatch, owner, step
):
    dump = Dump(spark, make_dump(posts=INITIAL_ROWS, post_changes=CHANGES))
    table = VersionedTable(warehouse, "posts")
    table.start(dump.read("posts"))
    daily.apply_batches_together(table, dump, FEED)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(owner, step, stop)
        table.compact()
    assert_merged(table)
    assert_merged(
        VersionedTable(
            Warehouse(spark, unique_name("reopened"), warehouse.location), "posts"
        )
    )
    table.compact()
    assert_merged(table)


def test_compacted_partitions_match_merged_posts_and_target_file_size(
    spark, sample_dumps
):
    source = str(sample_dumps / "sf0.01")
    target_bytes = 100_000
    partition_stats = queries.posts_table_compaction(spark, source, target_bytes)
    sql = """SELECT creation_year, count(*) AS row_count, count(change_id) AS changed_rows,
                 coalesce(sum(score), 0)::BIGINT AS score_total, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
                 count(*) AS stored_rows
             FROM merged_posts GROUP BY ALL"""
    assert_matches_sql(
        partition_stats.drop("files_before", "files_after", "bytes_after"),
        source,
        with_shared_terms(sql),
    )
    assert all(
        1 <= row.files_after <= 1 + 4 * row.bytes_after / target_bytes
        for row in partition_stats.collect()
    )


def test_reinitializing_table_resets_all_batches_to_pending(started):
    table, dump = started
    daily.apply_batches_together(table, dump, FEED)
    assert table.start(dump.read("posts")).count() == len(INITIAL_ROWS)
    assert len(daily.apply_batches_together(table, dump, FEED)) == 3
    assert_merged(table)


def test_backfill_overwrites_or_clears_only_target_partition(
    spark, make_dump, warehouse
):
    def build_dump(*rows):
        return Dump(spark, make_dump(posts=list(rows)))

    backfill.load_with_run_id(build_dump(*INITIAL_ROWS), warehouse, "posts", load_run=1)
    files = data_file_mtimes(warehouse.folder("posts"))
    unchanged_files = {
        path: mtime
        for path, mtime in files.items()
        if "=2009" not in path and "=2013" not in path
    }
    corrected_dump = build_dump(post(1, 2008, "ignored"), post(7, 2009), post(8, 2009))
    for year in (2009, 2009, 2013):
        backfill.backfill_year(corrected_dump, warehouse, "posts", year, load_run=2)

    assert_same_rows(
        warehouse.read("posts").select("id", "load_run").collect(),
        [(1, 1), (4, 1), (7, 2), (8, 2)],
    )
    assert (
        len(unchanged_files) == 2
        and unchanged_files.items()
        <= data_file_mtimes(warehouse.folder("posts")).items()
    )
