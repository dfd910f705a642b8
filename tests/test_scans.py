"""Tests for column pruning, predicate pushdown and partition pruning in reports."""

import re

import pytest

from forumlake.directory import all_queries
from forumlake.sources.dump import Dump
from forumlake.sources.warehouse import in_years
from forumlake.tables import bronze
from tests.compare import get_physical_plan

QUERIES = all_queries()
LONG_TEXT_COLUMNS = {"body", "about_me", "comment_text", "revision_text"}


@pytest.fixture
def plan(spark, odd_dump):
    """Return a function that gets a query's physical plan with untruncated column and filter lists."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name: get_physical_plan(QUERIES[name](verbose_session, odd_dump))


@pytest.mark.parametrize(
    "name",
    [
        "activation_rate_7d",
        "closure_spells",
        "dq_counter_drift",
        "dq_orphans",
        "engagement_cube",
        "onboarding_funnel",
        "question_thread_summary",
        "top_answerers_per_tag",
        "user_activity_summary",
        "user_sessions",
    ],
)
def test_long_text_columns_are_pruned(plan, name):
    scanned_columns = {
        column
        for scan in re.findall(r"ReadSchema: (.*)", plan(name))
        for column in re.findall(r"(\w+):", scan)
    }
    assert scanned_columns and not scanned_columns & LONG_TEXT_COLUMNS


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("activation_rate_7d", "IsNotNull(user_id)"),
        ("closure_spells", "In(post_history_type_id, [10,11])"),
        ("post_score_timeline", "In(vote_type_id, [2,3])"),
        ("post_state_as_of", "LessThan(creation_date,1293840000000000000)"),
        ("velocity_with_comments", "LessThan(creation_date,2012-01-01T00:00)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


def test_year_filter_prunes_partitions(spark, odd_dump, warehouse):
    votes_df = bronze.source_job(Dump(spark, odd_dump), "votes").run(warehouse)
    files = votes_df.filter(in_years([2009])).inputFiles()
    assert files and all("creation_year=2009" in file for file in files)
