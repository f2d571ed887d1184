"""Session entry reports scale by adding tasks, keeping task size bounded as session data grows."""

import uuid
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from loadstone.plans.shop import pages, queries, sql, traffic
from tests.support import assert_matches_sql, assert_rows, frame, write_data_dir

PAGES = ["/home", "/products", "/products/1", "/products", "/products/1"] * 4
ACTIONS = ["search", "view_product"] * 10
SESSIONS_PER_TASK = 2
SESSION_SCHEMA = "session_id string, user_id string, pages_visited array<string>, actions array<string>"


@pytest.fixture
def full_tasks(spark):
    """Return the task count for the page views, which exceeds the core and shuffle partition counts."""
    return spark.sparkContext.defaultParallelism + 20


@pytest.fixture
def folder(tmp_path, monkeypatch, full_tasks):
    monkeypatch.setattr(pages, "ENTRIES_PER_TASK", SESSIONS_PER_TASK * len(PAGES))
    session_indices = range(SESSIONS_PER_TASK * full_tasks)
    sessions = [
        (n, f"s{n}", f"u{n % 3}", None, None, PAGES, None, ACTIONS)
        for n in session_indices
    ]
    return write_data_dir(
        tmp_path, session_docs=[*sessions, (-1, "without lists", "u0")]
    )


@pytest.fixture
def stages(spark):
    """Yield a function that lists the Spark stages of the jobs the test has submitted so far."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker = sc.statusTracker()

    def get_stages():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_infos = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return [stage for stage in stage_infos if stage]

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_stages
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def most_tasks(stages):
    """Return a function that gets the maximum task count across the test's stages so far."""
    return lambda: max(stage.numTasks for stage in stages())


@pytest.fixture
def shuffled_rows(spark, stages):
    """Return a function that counts the shuffle records the test has written so far."""
    get_last_attempt = spark.sparkContext._jsc.sc().statusStore().lastStageAttempt
    return lambda: sum(
        get_last_attempt(stage.stageId).shuffleWriteRecords() for stage in stages()
    )


def test_favourites_task_count_scales_with_pages_and_actions(
    spark, folder, full_tasks, most_tasks
):
    assert_matches_sql(
        queries.mart_user_favourites(spark, folder), folder, sql.USER_FAVOURITES
    )
    assert most_tasks() == 2 * full_tasks


def test_favourites_shuffle_unexploded_sessions_for_non_skewed_users(
    spark, tmp_path, shuffled_rows
):
    visited = [f"/products/{n}" for n in range(100)]
    sessions = [
        (n, f"s{n}", f"u{n % 20}", None, None, visited, None, ACTIONS)
        for n in range(60)
    ]
    data_dir = write_data_dir(tmp_path, session_docs=sessions)
    assert_matches_sql(
        queries.mart_user_favourites(spark, data_dir), data_dir, sql.USER_FAVOURITES
    )
    # One shuffle each to deduplicate, count entries per user and repartition sessions by user.
    assert 0 < shuffled_rows() <= 3 * len(sessions)


@pytest.mark.parametrize(
    "bar", [1, 10, 1000], ids=["all_busy", "one_busy", "none_busy"]
)
def test_favourites_handle_edge_cases_at_any_skew_threshold(spark, monkeypatch, bar):
    monkeypatch.setattr(pages, "ENTRIES_PER_TASK", bar * pages.MIN_USERS_PER_TASK)
    # The most visited page overall is the least visited within each of these sessions.
    skewed_rows = [
        (f"s{n}", "busy", [f"/{n}a", f"/{n}b", f"/{n}c"] * 2 + ["/z"], [])
        for n in range(5)
    ]
    edge_case_rows = [
        ("twice", "u", ["/a", None, "/a"], None),
        ("twice", "u", ["/a", ""], ["/a"]),
        (None, "u", ["/b"], [None]),
        (None, "u", ["/b"], []),
        ("twice", "", ["/a", "/A"], None),
        ("no entries", "idle", None, []),
        ("no user", None, ["/a"], ["search"]),
    ]
    assert_rows(
        traffic.rank_user_favourites(
            frame(spark, SESSION_SCHEMA, skewed_rows + edge_case_rows)
        ),
        [
            ("busy", "page", 1, "/z", 5, 5),
            ("busy", "page", 2, "/0a", 2, 1),
            ("busy", "page", 3, "/0b", 2, 1),
            ("u", "page", 1, "/a", 3, 1),
            ("u", "page", 2, "/b", 2, 1),
            ("u", "page", 3, "", 1, 1),
            ("u", "action", 1, "/a", 1, 1),
            ("", "page", 1, "/A", 1, 1),
            ("", "page", 2, "/a", 1, 1),
        ],
    )


def test_only_skewed_users_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pages, "ENTRIES_PER_TASK", 500 * len(PAGES))
    users = ["busy"] * 5000 + ["a", "b", "c"] * 5
    rows = [(f"s{n}", user, PAGES) for n, user in enumerate(users)]
    sessions_df = frame(
        spark, SESSION_SCHEMA, rows + [(f"empty{n}", "a", []) for n in range(5000)]
    )
    non_skewed_counts_df, skewed_counts_df = (
        df.groupBy("user_id", spark_partition_id()).count().select("user_id", "count")
        for df in pages.repartition_by_user_skew(sessions_df, "pages_visited")
    )
    assert_rows(non_skewed_counts_df, [("a", 5), ("b", 5), ("c", 5)])
    assert max(count for _, count in skewed_counts_df.collect()) < 600


def test_skew_threshold_increases_to_cap_skewed_user_count(spark, monkeypatch):
    monkeypatch.setattr(pages, "ENTRIES_PER_TASK", pages.MIN_USERS_PER_TASK)
    monkeypatch.setattr(pages, "MAX_BUSY_USERS", 5)
    users = ["busy"] * 10 + [f"u{n}" for n in range(10)]
    sessions_df = frame(
        spark, SESSION_SCHEMA, [(f"s{n}", user, PAGES) for n, user in enumerate(users)]
    )
    _, skewed_df = pages.repartition_by_user_skew(sessions_df, "pages_visited")
    assert_rows(skewed_df.select("user_id"), [("busy",)] * 10)


def test_page_traffic_task_count_scales_with_page_views(
    spark, folder, full_tasks, most_tasks
):
    assert_matches_sql(queries.page_traffic(spark, folder), folder, sql.PAGE_TRAFFIC)
    assert most_tasks() == full_tasks


def test_click_depth_task_count_scales_with_page_views(
    spark, folder, full_tasks, most_tasks
):
    expected = [
        ("/home", 0, None),
        ("/products", 1, "/home"),
        ("/products/1", 2, "/products"),
    ]
    assert_rows(queries.click_depth(spark, folder), expected)
    assert most_tasks() == full_tasks


def test_page_transitions_task_count_scales_with_page_views(
    spark, folder, full_tasks, most_tasks
):
    with mock.patch.object(
        pages, "spread_sessions", wraps=pages.spread_sessions
    ) as spread_spy:
        assert_matches_sql(
            queries.page_transitions(spark, folder), folder, sql.PAGE_TRANSITIONS
        )
    assert most_tasks() == full_tasks
    assert spread_spy.call_args.args[0].columns == ["session_id", "pages_visited"]
