"""Test report edge cases on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from forumlake.directory import all_queries
from tests.compare import assert_same_rows

DAY = date(2010, 5, 1)
NOON = datetime(2010, 5, 1, 12)
NOON_NANOS = 1_272_715_200 * 10**9
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def report(spark, make_dump):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, make_dump(**tables)
    )


def make_question(number, owner, created_at=NOON, **columns):
    return {
        "id": number,
        "post_type_id": "1",
        "owner_user_id": owner,
        "creation_date": created_at,
    } | columns


def answer(number, parent_id, owner, created_at=NOON, **columns):
    return make_question(
        number,
        owner,
        created_at,
        post_type_id="2",
        parent_id=str(parent_id).encode(),
        **columns,
    )


def events(*user_timestamps):
    return [
        {"id": i, "user_id": user_id, "creation_date": ts}
        for i, (user_id, ts) in enumerate(user_timestamps)
    ]


def change(change_id, batch_day, change_hour, number):
    metadata = {"change_id": change_id, "batch_date": date(2012, 1, batch_day)}
    return metadata | {"changed_at": NOON.replace(hour=change_hour), "id": number}


def test_onboarding_funnel_drops_one_user_at_each_step(report):
    posts = [
        make_question(10, 1, NOON - TICK),
        *(make_question(10 * user_id, user_id) for user_id in (2, 3, 4)),
        answer(21, 20, 2),
        answer(22, 20, 9, NOON - TICK),
        answer(31, 30, None),
        answer(41, 40, 3),
        answer(11, 10, 4, NOON + TICK),
        answer(99, 98, 3, NOON + TICK),
    ]
    users = [
        *({"id": user_id, "creation_date": NOON} for user_id in (1, 2, 3, 4)),
        {"id": 5},
    ]
    assert report("onboarding_funnel", users=users, posts=posts).collect() == [
        (DAY, 4, 3, 2, 1)
    ]


def test_sessions_split_only_when_inactivity_exceeds_thirty_minutes(report):
    second_ts = NOON + 30 * MINUTE
    third_ts = NOON + 60 * MINUTE + TICK
    comments = events((7, second_ts), (7, third_ts), (7, None), (None, NOON))
    sessions_df = report(
        "user_sessions", posts=[make_question(1, 7)], comments=comments * 2
    )
    assert_same_rows(
        sessions_df.collect(),
        [(7, 1, NOON, second_ts, 1, 1), (7, 2, third_ts, third_ts, 0, 1)],
    )


def test_closure_spells_ignore_redundant_close_and_reopen_events(report):
    status_events = [
        (11, 0),
        (10, 999),
        (10, 10**9),
        (11, 2 * 10**9 + 998),
        (10, 2 * 10**9 + 998),
    ]
    history = [
        {
            "id": i,
            "post_id": 1,
            "post_history_type_id": type_id,
            "creation_date": NOON_NANOS + offset_ns,
            "user_id": i,
        }
        for i, (type_id, offset_ns) in enumerate(status_events)
    ]
    reopened_at = NOON + timedelta(seconds=2)
    closures_df = report("closure_spells", posthistory=history * 2)
    assert_same_rows(
        closures_df.collect(),
        [(1, 1, NOON, reopened_at, 1, 1), (1, 2, reopened_at, None, 4, None)],
    )


def test_load_audit_counts_each_input_row_in_exactly_one_category(report):
    first_day = [
        change(1, 2, 5, 1),
        change(1, 2, 5, 1),
        change(2, 2, 5, None),
        change(3, 2, 5, 2),
        change(4, 2, 5, 2),
    ]
    changes = [*first_day, change(5, 3, 4, 1), change(6, 3, 5, 2)]
    expected = [
        (date(2012, 1, 2), 5, 1, 1, 1, 0, 1, 1),
        (date(2012, 1, 3), 2, 0, 0, 0, 1, 1, 0),
    ]
    assert_same_rows(
        report("daily_load_audit", posts=[{"id": 1}], post_changes=changes).collect(),
        expected,
    )


def test_rolling_active_users_respects_seven_and_thirty_day_windows(report):
    votes = events(
        (1, NOON), (1, NOON), (2, NOON + timedelta(31)), (1, NOON + timedelta(31))
    )
    metrics = {
        (row[0] - DAY).days: tuple(row[1:])
        for row in report("rolling_active_users", votes=votes).collect()
    }
    assert sorted(metrics) == list(range(32))
    assert [metrics[day] for day in (0, 6, 7, 29, 30, 31)] == [
        (1, 1, 1, 1, 1.0),
        (0, 1, 1, 0, 0.0),
        (0, 0, 1, 0, 0.0),
        (0, 0, 1, 0, 0.0),
        (0, 0, 0, 0, None),
        (2, 2, 2, 1, 1.0),
    ]


def test_revision_metrics_weight_scores_by_revision_count_and_deduplicate_tags(report):
    posts = [
        make_question(1, 1, tags="|a|a|b|", score=1),
        make_question(2, 1, tags="a", score=7),
        make_question(3, 1, tags="||"),
    ]
    history = [
        {
            "id": revision_id,
            "post_id": post_id,
            "user_id": user_id,
            "creation_date": NOON_NANOS,
        }
        for revision_id, (post_id, user_id) in enumerate(
            [(1, 5), (1, None), (2, 5), (2, 6), (3, 6), (4, 6)]
        )
    ]
    users = [{"id": 6, "user_location": "Oslo"}]
    metrics_df = report(
        "revision_metrics", posts=posts, posthistory=history * 2, users=users
    )
    expected = [
        ("a", "unknown", 3, 2, 1, 3.0),
        ("b", "unknown", 2, 1, 1, 1.0),
        ("a", "Oslo", 1, 1, 1, 7.0),
    ]
    assert_same_rows(
        metrics_df.collect(), [(tag, DAY, *rest) for tag, *rest in expected]
    )


def test_engagement_cube_subtotals_count_each_question_once(report):
    asked_at = datetime(2011, 12, 31, 22)
    posts = [
        make_question(1, 1, asked_at, tags="|a|b|", view_count=2),
        make_question(2, 9, asked_at, view_count=6),
        make_question(3, 1),
    ]
    cube_df = report(
        "engagement_cube", posts=posts, users=[{"id": 1, "user_location": "Oslo"}]
    )
    cells = [(tag, location, 1, 2, 1.0) for tag in "ab" for location in ("Oslo", None)]
    cells += [
        (None, "Oslo", 1, 2, 1.0),
        (None, "unknown", 1, 6, 3.0),
        (None, None, 2, 8, 2.0),
    ]
    months = date(2011, 12, 1), None
    assert_same_rows(
        cube_df.collect(),
        [(tag, month, *rest) for tag, *rest in cells for month in months],
    )


def test_thread_summary_aggregates_answers_comments_and_votes(report):
    posts = [
        make_question(1, 7, accepted_answer_id=4),
        make_question(2, None, accepted_answer_id=4),
    ]
    posts += [answer(3, 1, 7), answer(4, 1, 8, score=-1), answer(5, 1, None, score=-1)]
    comments = [
        {"id": 1, "post_id": 1, "user_id": 8},
        {"id": 2, "post_id": 5, "user_id": 9},
    ]
    votes = [
        {"id": post, "post_id": post, "vote_type_id": type_id}
        for post, type_id in [(1, 2), (3, 2), (4, 3), (5, 5)]
    ]
    summary_df = report(
        "question_thread_summary", posts=posts, comments=comments * 2, votes=votes * 2
    )
    assert_same_rows(
        summary_df.collect(),
        [(1, 3, 2, 2, 1, 3, 4, True), (2, 0, 0, 0, 0, 0, None, False)],
    )


def test_user_history_orders_late_arriving_changes_by_event_time(report):
    changes = [
        change(1, 2, 9, 1),
        change(1, 2, 9, 1),
        change(2, 3, 5, 1),
        change(3, 3, 5, 2),
        change(4, 3, 5, None),
    ]
    history_df = report("dim_users_history", users=[{"id": 1}], user_changes=changes)
    at_5am = NOON.replace(hour=5)
    at_9am = NOON.replace(hour=9)
    expected = [
        (1, 0, None, None, at_5am),
        (1, 1, 2, at_5am, at_9am),
        (1, 2, 1, at_9am, None),
        (2, 1, 3, at_5am, None),
    ]
    assert_same_rows(
        history_df.select(
            "id", "version", "change_id", "valid_from", "valid_to"
        ).collect(),
        expected,
    )


def test_survival_curve_treats_active_users_as_censored(report):
    january = datetime(2011, 1, 1)
    december = datetime(2011, 12, 28)
    users = [
        {"id": i, "creation_date": ts}
        for i, ts in enumerate([january, january, january, december, january])
    ]
    votes = events(
        (0, january + timedelta(6)),
        (1, january + timedelta(7)),
        (2, december),
        (3, december),
    )
    curve_df = report("user_survival_curve", users=users, votes=votes)
    assert_same_rows(
        curve_df.collect(),
        [
            (2011, 0, 1, 1, 4, 0.75),
            (2011, 1, 1, 0, 2, 0.375),
            (2011, 51, 0, 1, 1, 0.375),
        ],
    )


def test_growth_accounting_counts_new_retained_churned_and_resurrected_users(report):
    votes = events(
        *(
            (user, datetime(2010, month, 28))
            for user, month in [(1, 1), (2, 1), (1, 2), (2, 4), (3, 4)]
        )
    )
    growth_df = (
        report("user_growth_accounting", votes=votes)
        .orderBy("activity_month")
        .drop("activity_month")
    )
    expected = [
        (2, 2, 0, 0, 0, None),
        (1, 0, 1, 1, 0, 0.0),
        (0, 0, 0, 1, 0, 0.0),
        (2, 1, 0, 0, 1, None),
    ]
    assert growth_df.collect() == expected


def test_trial_readout_groups_users_by_first_exposure_and_treats_target_as_inclusive(
    report,
):
    def make_exposure(number, user_id, day, variant):
        return {
            "exposure_id": number,
            "user_id": user_id,
            "shown_at": NOON + timedelta(day),
        } | variant

    control = {"is_control": True}
    treatment = {"is_control": False, "post_type": "Answer"}
    exposures = [
        make_exposure(user, user, 7, control if user < 2 else treatment)
        for user in range(7)
    ]
    exposures += [
        make_exposure(7, 0, 7, treatment),
        make_exposure(8, 8, 8, treatment),
        make_exposure(9, 9, -1, treatment),
        make_exposure(10, 9, 0, treatment),
    ]
    votes = events(
        *(
            (user, NOON + timedelta(day))
            for user, day in [(0, 0), (2, 7), (3, 7), (4, 7), (5, 8), (5, 31)]
        )
    )
    users = [{"id": user_id, "creation_date": NOON} for user_id in range(10)]
    readout_df = report(
        "onboarding_trial_readout",
        users=users,
        votes=votes,
        recommendation_exposures=exposures * 2,
    )
    expected = [
        ("activation", True, None, 2, 1, None, None),
        ("retention", True, None, 2, 0, None, None),
    ]
    for post_type in ("Answer", None):
        expected += [
            ("activation", False, post_type, 5, 3, 1.2, True),
            ("retention", False, post_type, 5, 1, None, None),
        ]
    assert_same_rows(
        readout_df.drop("rate", "ratio_low", "ratio_high").collect(), expected
    )
