"""Tests that approximate reports match the exact results within their error bounds."""

import pytest

from forumlake.engagement import tags
from forumlake.engagement.queries import approx_velocity_quantiles
from forumlake.specification import with_shared_terms
from forumlake.threads import votes
from forumlake.threads.queries import approx_most_voted_posts, approx_tag_audience
from forumlake.users import active_users
from forumlake.users.queries import approx_active_users
from tests.compare import open_dump


@pytest.fixture(params=["sample", "odd"])
def source(request, sample_dumps, odd_dump):
    return odd_dump if request.param == "odd" else str(sample_dumps / "sf0.1")


def run_exact_query(source, sql):
    return open_dump(source).execute(with_shared_terms(sql)).fetchall()


def assert_counts_close(estimated, exact):
    """Compare (key, count, distinct count) rows, allowing error only in the distinct count."""
    assert sorted(row[:2] for row in estimated) == sorted(row[:2] for row in exact)
    assert {row[0]: row[2] for row in estimated} == pytest.approx(
        {row[0]: row[2] for row in exact}, rel=0.05, abs=2
    )


def assert_quantiles_close(estimated, values_by_tag):
    assert {row.tag: row.questions for row in estimated} == {
        tag: len(values) for tag, values in values_by_tag.items()
    }
    for row in estimated:
        values = values_by_tag[row.tag]
        for name, quantile in tags.QUANTILES.items():
            assert row[name] in values
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.005
            ) * len(values)
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.005
            ) * len(values)


def assert_heavy_posts_found(estimated, exact):
    heavy_hitters = {
        (month, post_id): (total, count) for month, post_id, total, count in estimated
    }
    assert len(heavy_hitters) == len(estimated)
    for month, post_id, total, count in exact:
        if (month, post_id) in heavy_hitters:
            assert count >= 0.001 * total
            assert heavy_hitters.pop((month, post_id)) == (
                total,
                pytest.approx(count, abs=0.001 * total),
            )
        else:
            assert count < 0.002 * total
    assert not heavy_hitters


def test_active_users(spark, source):
    sql = """SELECT period, count(*), count(DISTINCT user_id) FROM (
                 SELECT *, unnest([strftime(activity_at, '%Y-%m'), strftime(activity_at, '%Y'), 'all']) AS period
                 FROM activity
             ) GROUP BY period"""
    assert_counts_close(
        approx_active_users(spark, source).collect(), run_exact_query(source, sql)
    )


def test_tag_audience(spark, source):
    sql = """SELECT tag, count(DISTINCT question_id), count(DISTINCT user_id) FROM (
                 SELECT question_id, owner_user_id AS user_id FROM thread_posts
                 UNION SELECT question_id, user_id FROM thread_posts JOIN raw_comments USING (post_id)
             ) JOIN post_tags ON id = question_id GROUP BY tag"""
    estimated = approx_tag_audience(spark, source).collect()
    exact = run_exact_query(source, sql)
    assert_counts_close(estimated, exact)
    assert {row[0] for row in estimated if row[2] == 0} == {
        row[0] for row in exact if row[2] == 0
    }


def test_velocity_quantiles(spark, source):
    sql = "SELECT tag, list(velocity) FROM scored_questions JOIN post_tags USING (id) GROUP BY tag"
    assert_quantiles_close(
        approx_velocity_quantiles(spark, source).collect(),
        dict(run_exact_query(source, sql)),
    )


def test_most_voted_posts(spark, source):
    sql = """SELECT date_trunc('month', creation_date)::DATE AS vote_month, post_id,
                 sum(count(*)) OVER (PARTITION BY vote_month), count(*)
             FROM raw_votes WHERE post_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY 1, 2"""
    assert_heavy_posts_found(
        approx_most_voted_posts(spark, source).collect(), run_exact_query(source, sql)
    )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    num_rows = 400_000
    df = spark.range(num_rows).selectExpr(
        "id AS user_id",
        "TIMESTAMP_NTZ '2010-01-01 00:00:00' AS activity_at",
        "activity_at AS creation_date",
        "if(id % 4 = 0, -floor(sqrt(id / 10)), id) AS post_id",
        "double(hash(id)) AS velocity",
        "'a' AS tags",
    )
    expected_counts = [
        (period, num_rows, num_rows) for period in ("2010-01", "2010", "all")
    ]
    assert_counts_close(active_users.approx_active_users(df).collect(), expected_counts)

    velocities = df.select("velocity").toArrow()["velocity"].to_pylist()
    assert_quantiles_close(
        tags.approx_velocity_quantiles(df).collect(), {"a": velocities}
    )

    vote_counts = df.groupBy("post_id").count().filter("count > 1")
    exact = vote_counts.selectExpr(
        "DATE '2010-01-01'", "post_id", str(num_rows), "count"
    ).collect()
    assert any(count >= 0.002 * num_rows for *_, count in exact)
    assert_heavy_posts_found(votes.approx_most_voted_posts(df).collect(), exact)
