"""The optimized recommenders must return the same recommendations as a brute-force computation."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from forumlake.operators.skew import skew_join
from forumlake.recommendations import queries, questions, tags
from forumlake.specification import load_query_sql, with_shared_terms
from tests.compare import assert_matches_sql, open_dump

RECENT_DATE = datetime(2011, 12, 30)


def make_question(number, tag_names, views, owner=None):
    question = {
        "id": number,
        "post_type_id": "1",
        "creation_date": RECENT_DATE,
        "owner_user_id": owner,
    }
    return question | {"tags": "|".join(tag_names), "view_count": views}


def test_recommends_questions_when_top_candidates_are_seen_or_interests_are_broad(
    spark, make_dump
):
    tag_names = [f"tag{i}" for i in range(40)]
    posts = [make_question(i, "ab", 1000 + i, owner=1) for i in range(200)]
    posts += [make_question(200 + i, "ab"[: i % 3], 1 + i % 4) for i in range(20)]
    posts += [
        make_question(300, tag_names, 5, owner=2),
        make_question(301, tag_names[5:], 1),
        make_question(302, tag_names[:6], 1),
    ]
    posts += [
        make_question(303, tag_names[:7], 1),
        make_question(304, tag_names[:5], 9),
        make_question(305, [*tag_names[:2], "b"], 9),
    ]
    source = make_dump(
        users=[{"id": user_id, "creation_date": RECENT_DATE} for user_id in (1, 2, 3)],
        posts=posts,
    )

    recommendations_df = queries.recommend_questions(spark, source)
    assert_matches_sql(
        recommendations_df, source, load_query_sql(queries.recommend_questions)
    )
    second_user_rows = (
        recommendations_df.filter("user_id = 2").orderBy("list_position").collect()
    )
    assert [row.shared_tags for row in second_user_rows] == [35, 7, 6, 5, 2]


def test_recommends_questions_for_user_with_many_interests(spark, make_dump):
    tag_names = [f"tag{i}" for i in range(150)]
    posts = [make_question(i, [tag], 1, owner=1) for i, tag in enumerate(tag_names)]
    posts += [
        make_question(500 + overlap, [*tag_names[:overlap], "other"], 50 - overlap)
        for overlap in range(4)
    ]
    source = make_dump(users=[{"id": 1, "creation_date": RECENT_DATE}], posts=posts)

    recommendations_df = queries.recommend_questions(spark, source)
    assert_matches_sql(
        recommendations_df, source, load_query_sql(queries.recommend_questions)
    )
    assert [
        row.shared_tags for row in recommendations_df.orderBy("list_position").collect()
    ] == [3, 2, 1, 0]


@pytest.mark.parametrize("interests", [7, 120])
def test_join_output_scales_linearly_with_skewed_tags(
    spark, make_dump, monkeypatch, interests
):
    def make_skewed_dump(size):
        """Build a dump with `size` new users and `size` open seven-tag questions, skewed toward a few hot tags."""
        rng, posts = random.Random(size), []

        def sample_tags(count):
            return [
                "all",
                *rng.sample("abcd", 2),
                *map(str, rng.sample(range(50 * size), count - 3)),
            ]

        for i in range(size):
            user_tags = sample_tags(interests)
            candidate_tags = sample_tags(7)
            posts += [
                make_question(i, user_tags, 0, owner=i),
                make_question(-1 - i, candidate_tags, rng.randint(1, 99)),
            ]
        return make_dump(
            users=[
                {"id": user_id, "creation_date": RECENT_DATE} for user_id in range(size)
            ],
            posts=posts,
        )

    def counting_skew_join(*args):
        joined_df = skew_join(*args)
        join_row_counts[-1] += joined_df.count()
        return joined_df

    join_row_counts = []
    monkeypatch.setattr(questions, "skew_join", counting_skew_join)
    for source in map(make_skewed_dump, (200, 800)):
        join_row_counts.append(0)
        assert_matches_sql(
            queries.recommend_questions(spark, source),
            source,
            load_query_sql(queries.recommend_questions),
        )
    assert join_row_counts[1] < 5 * join_row_counts[0]


def tag_uses(source, date_predicate):
    sql = f"""SELECT owner_user_id, tag, count(*) FROM thread_posts JOIN post_tags ON id = question_id
              WHERE owner_user_id IS NOT NULL AND creation_date {date_predicate} GROUP BY ALL"""
    usage_by_user = defaultdict(dict)
    for user, tag, count in (
        open_dump(source).execute(with_shared_terms(sql)).fetchall()
    ):
        usage_by_user[user][tag] = count
    return usage_by_user


def get_tag_lists(spark, source):
    recommendations = defaultdict(list)
    for row in (
        queries.tag_recommender(spark, source).orderBy("list_position").collect()
    ):
        recommendations[row.user_id].append(row)
        assert row.list_position == len(recommendations[row.user_id])
    return recommendations


def test_tag_recommender_beats_popularity_baseline_on_holdout(spark, sample_dumps):
    source = str(sample_dumps / "sf0.1")
    train = tag_uses(source, "< '2011-07-01'")
    holdout = tag_uses(source, ">= '2011-07-01'")
    recommendations = get_tag_lists(spark, source)
    users_per_tag = Counter(tag for tag_counts in train.values() for tag in tag_counts)
    tags_by_popularity = sorted(
        users_per_tag, key=lambda tag: (-users_per_tag[tag], tag)
    )

    returning_users = train.keys() & holdout.keys()
    hits = sum(
        any(row.tag in holdout[user] for row in recommendations[user])
        for user in returning_users
    )
    baseline = {
        user: [tag for tag in tags_by_popularity if tag not in train[user]][:5]
        for user in returning_users
    }
    assert hits > 1.5 * sum(
        any(tag in holdout[user] for tag in baseline[user]) for user in returning_users
    )


@pytest.mark.parametrize("dump", ["sample", "odd"])
def test_tag_recommendations_match_brute_force_scoring(
    spark, sample_dumps, odd_dump, as_if_huge, dump
):
    source = odd_dump if dump == "odd" else str(sample_dumps / "sf0.001")
    usage_by_user = tag_uses(source, "< '2011-07-01'")
    recommendations = get_tag_lists(spark, source)
    users_per_tag = Counter(
        tag for tag_counts in usage_by_user.values() for tag in tag_counts
    )
    sql = """SELECT a.tag, b.tag, count(*) FROM questions JOIN post_tags a USING (id) JOIN post_tags b USING (id)
             WHERE owner_user_id IS NOT NULL AND creation_date < '2011-07-01' GROUP BY ALL"""
    cooccurrences = Counter(
        {
            (a, b): n
            for a, b, n in open_dump(source).execute(with_shared_terms(sql)).fetchall()
        }
    )

    def compute_affinity(tag_counts, tag):
        confidences = {
            used_tag: cooccurrences[used_tag, tag]
            / (cooccurrences[used_tag, used_tag] + tags.SHRINKAGE)
            for used_tag in tag_counts
        }
        association_score = sum(
            tag_counts[used_tag] * confidence
            for used_tag, confidence in confidences.items()
            if confidence >= tags.MIN_CONFIDENCE
        )
        return association_score + tags.POPULARITY_WEIGHT * users_per_tag[tag] / len(
            usage_by_user
        )

    assert recommendations.keys() <= usage_by_user.keys()
    for user, tag_counts in usage_by_user.items():
        scores = {
            tag: compute_affinity(tag_counts, tag)
            for tag in users_per_tag
            if tag not in tag_counts
        }
        assert [row.affinity for row in recommendations[user]] == pytest.approx(
            sorted(scores.values(), reverse=True)[:5]
        )
        assert all(
            row.affinity == pytest.approx(scores.pop(row.tag))
            for row in recommendations[user]
        )
