"""Tests for held-out model accuracy, edge-case handling and recovery of known effects from synthetic data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from forumlake.models import queries, retention
from forumlake.models.question_engagement import MEASURES
from forumlake.specification import with_shared_terms
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(params=["sample", "odd"])
def source(request, sample_dumps, odd_dump):
    return odd_dump if request.param == "odd" else str(sample_dumps / "sf0.1")


def columns(rows, split, *names):
    return (
        np.array([row[name] for row in rows if row.data_split == split])
        for name in names
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_retention_model_is_calibrated_and_meets_auc_threshold(spark, source):
    result = queries.retention_model(spark, source)
    sql = """SELECT user_id,
                 CASE WHEN signup_date < '2011-01-01' THEN 'train' WHEN signup_date < '2011-10-01' THEN 'test'
                     ELSE 'recent' END AS data_split,
                 if(last_day > 30, 1, 0) AS retained
             FROM lifecycles WHERE first_day <= 7"""
    assert_matches_sql(result.drop("probability"), source, with_shared_terms(sql))

    rows = result.collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    retained, probability = columns(rows, "train", "retained", "probability")
    assert probability.mean() == pytest.approx(retained.mean(), abs=0.01)
    assert log_loss(retained, probability) <= log_loss(retained, retained.mean())

    bins = defaultdict(list)
    for row in rows:
        bins[row.data_split, min(int(row.probability * 10), 9) / 10].append(
            (row.probability, row.retained)
        )
    expected = [
        (*bin_key, len(users), *np.mean(users, axis=0).tolist())
        for bin_key, users in bins.items()
    ]
    assert_same_rows(retention.calibration(result).collect(), expected)

    retained, probability = columns(rows, "test", "retained", "probability")
    if len(retained) >= 1000:
        concordance = np.sign(
            probability[retained == 1, None] - probability[retained == 0]
        )
        assert (concordance.mean() + 1) / 2 >= 0.62


def test_retention_predictions_ignore_test_user_activity_after_day_7(spark, make_dump):
    users = [
        {"id": user_id, "creation_date": datetime(2010 + user_id // 20, 3, 1)}
        for user_id in range(22)
    ]
    activity_days = [(user, 0) for user in users] + [
        (user, day) for user in users[:8] for day in (3, 40)
    ]
    activity_days += [(users[21], day) for day in (8, 9, 40)]
    votes = [
        {
            "id": vote_id,
            "user_id": user["id"],
            "creation_date": user["creation_date"] + timedelta(day),
        }
        for vote_id, (user, day) in enumerate(activity_days)
    ]
    rows = {
        row.user_id: row
        for row in queries.retention_model(
            spark, make_dump(users=users, votes=votes)
        ).collect()
    }
    assert (rows[20].retained, rows[21].retained) == (0, 1)
    assert rows[20].probability == rows[21].probability < rows[0].probability


def test_engagement_model_explains_held_out_variance(spark, source):
    result = queries.question_engagement_model(spark, source)
    sql = """SELECT id AS question_id, if(creation_date < '2011-07-01', 'train', 'test') AS data_split,
                 ln(points) AS log_points
             FROM questions WHERE points > 0 AND creation_date < '2012-01-01'"""
    assert_matches_sql(
        result.drop("predicted_log_points"), source, with_shared_terms(sql)
    )

    rows = result.collect()
    assert np.isfinite([row.predicted_log_points for row in rows]).all()
    actual, predicted = columns(rows, "train", "log_points", "predicted_log_points")
    assert np.mean((actual - predicted) ** 2) <= actual.var()
    actual, predicted = columns(rows, "test", "log_points", "predicted_log_points")
    if len(actual) >= 1000:
        assert np.mean((actual - predicted) ** 2) <= 0.75 * actual.var()


def test_engagement_factors_recover_known_effect(spark, make_dump):
    rng, posts = random.Random(0), []
    for post_id in range(2000):
        asked_at = datetime(2010, 1, 1) + timedelta(hours=rng.randrange(8000))
        has_code = rng.random() < 0.5
        question = {"id": post_id, "post_type_id": "1", "creation_date": asked_at}
        posts.append(
            question
            | {
                "body": "<code>" if has_code else "<span>",
                "view_count": 300 if has_code else 100,
            }
        )
    effects = queries.question_engagement_factors(
        spark, make_dump(posts=posts)
    ).collect()
    expected = dict.fromkeys(MEASURES, 1.0) | {"has_code": 3.0}
    assert {row.measure: row.points_factor for row in effects} == pytest.approx(
        expected, rel=0.1
    )


@pytest.mark.parametrize(
    "months",
    [[8], [1, 8], [1, 2, 8]],
    ids=["nothing to learn", "one example", "equal examples"],
)
def test_engagement_model_handles_degenerate_training_sets(spark, make_dump, months):
    posts = [
        {
            "id": n,
            "post_type_id": "1",
            "creation_date": datetime(2011, n, 1),
            "view_count": 7,
        }
        for n in months
    ]
    predictions = [
        row[3]
        for row in queries.question_engagement_model(
            spark, make_dump(posts=posts)
        ).collect()
    ]
    assert predictions == pytest.approx(
        [np.log(7) if len(months) > 1 else 0] * len(months)
    )


def test_segments_are_compact_converged_and_numbered_by_size(spark, source):
    result = queries.user_segments(spark, source)
    sql = """SELECT * FROM (
                 SELECT id AS user_id,
                     (SELECT count(*) FROM questions WHERE owner_user_id = u.id) AS questions,
                     (SELECT count(*) FROM answers WHERE owner_user_id = u.id) AS answers,
                     (SELECT count(DISTINCT c.id) FROM raw_comments c WHERE c.user_id = u.id) AS comment_count,
                     (SELECT count(DISTINCT v.id) FROM raw_votes v WHERE v.user_id = u.id) AS vote_count
                 FROM raw_users u
             ) WHERE questions + answers + comment_count + vote_count > 0"""
    assert_matches_sql(result.drop("segment"), source, with_shared_terms(sql))

    rows = np.array(result.collect())
    points = np.log1p(rows[:, 1:5])
    segments = rows[:, 5] - 1
    sizes = np.bincount(segments).tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.5 * ((points - points.mean(0)) ** 2).sum()


def test_segment_count_does_not_exceed_distinct_feature_vectors(spark, make_dump):
    votes = [
        {"id": vote_id, "user_id": user_id}
        for vote_id, user_id in enumerate([1, 2, 3, 3])
    ]
    result = queries.user_segments(
        spark,
        make_dump(users=[{"id": user_id} for user_id in range(1, 5)], votes=votes),
    )
    assert {row.user_id: row.segment for row in result.collect()} == {1: 1, 2: 1, 3: 2}


def community(retention_probability, first_types="12"):
    """Generate synthetic users with a random first post type (a space means no post) and given retention probability."""
    rng = random.Random(0)
    users = []
    posts = []
    comments = []
    for user_id in range(6000):
        signup = datetime(2010, 6, 1, 12) + timedelta(days=rng.randrange(450))
        first_type = rng.choice(first_types)
        users.append({"id": user_id, "creation_date": signup})
        if first_type != " ":
            posts.append(
                {
                    "id": user_id,
                    "post_type_id": first_type,
                    "owner_user_id": user_id,
                    "creation_date": signup,
                }
            )
        if rng.random() < retention_probability(first_type, signup.weekday() >= 5):
            comments.append(
                {
                    "id": user_id,
                    "user_id": user_id,
                    "creation_date": signup + timedelta(40),
                }
            )
    sunday_user, monday_user = (
        {"id": -day, "creation_date": datetime(2011, 12, day, 12)} for day in (25, 26)
    )
    return {
        "users": [*users, sunday_user, monday_user],
        "posts": posts,
        "comments": comments,
    }


def test_first_post_recommendations_and_uplift_recover_known_effect(spark, make_dump):
    source = make_dump(
        **community(
            lambda first_type, is_weekend: (
                0.6 if (first_type == "2") == is_weekend else 0.2
            )
        )
    )

    recommendations = queries.post_type_recommender(spark, source).collect()
    assert Counter(row.user_id for row in recommendations) == {-25: 2, -26: 2}
    assert {
        row.user_id: row.post_type for row in recommendations if row.list_position == 1
    } == {-25: "Answer", -26: "Question"}

    for effect in queries.recommendation_retention_effect(spark, source).collect():
        assert effect.uplift_low < 0.6 / 0.4 - 1 < effect.uplift_high
        assert effect.verdict == "above"


@pytest.mark.parametrize(
    "first_types", ["12", "1122   "], ids=["all post", "many never post"]
)
def test_no_uplift_when_post_type_does_not_affect_retention(
    spark, make_dump, first_types
):
    source = make_dump(
        **community(
            lambda first_type, _: 0.05 if first_type == " " else 0.4, first_types
        )
    )
    (effect,) = queries.recommendation_retention_effect(spark, source).collect()
    assert effect.uplift_low < 0 < effect.uplift_high and effect.verdict == "below"


def test_rare_post_type_is_recommended_but_not_ranked_first_on_small_sample(
    spark, make_dump
):
    tables = community(
        lambda first_type, _: {"1": 0.7, "2": 0.2, "3": 1}[first_type], "12" * 600 + "3"
    )
    recommendations = (
        queries.post_type_recommender(spark, make_dump(**tables))
        .filter("user_id = -26")
        .orderBy("list_position")
    )
    assert [row.post_type for row in recommendations.collect()] == [
        "Question",
        "Wiki",
        "Answer",
    ]


def test_first_post_models_handle_edge_case_rows(spark, odd_dump):
    recommendations = queries.post_type_recommender(spark, odd_dump)
    new_users_sql = "SELECT id AS user_id FROM raw_users WHERE creation_date::DATE BETWEEN '2011-12-25' AND '2011-12-31'"
    assert_matches_sql(
        recommendations.filter("list_position = 1").select("user_id"),
        odd_dump,
        new_users_sql,
    )
    assert all(0 <= row.stay_probability <= 1 for row in recommendations.collect())
    for effect in queries.recommendation_retention_effect(spark, odd_dump).collect():
        assert (
            0 <= effect.retention_if_followed <= 1 and effect.followers <= effect.users
        )
