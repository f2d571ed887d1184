"""Test that sketches stay within error bounds and models beat their baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, lit, to_date, when

from loadstone.plans.documents.collections import REVIEWS, SESSIONS, TICKETS
from loadstone.plans.documents.queries import read_deduplicated_documents
from loadstone.plans.documents.sql import EVENT_LOGS
from loadstone.plans.models import (
    queries,
    recommender,
    review_rejection,
    themes,
    ticket_routing,
)
from loadstone.plans.models.queries import SPLIT_DATE
from loadstone.plans.models.training import build_hashing_tf, load_model
from loadstone.plans.sensors.sql import CLEAN_READINGS
from loadstone.plans.shop import audience
from loadstone.plans.shop import queries as shop
from loadstone.plans.sql_fragments import (
    FIRST_REVIEWS,
    FIRST_SESSIONS,
    FIRST_TICKETS,
    LATEST_TICKETS,
    week_start,
    seconds_between,
)
from loadstone.plans.support.queries import sample_reviews_for_audit
from loadstone.sources.documents import FileStore
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    run_sql,
    sample_dir,
    write_data_dir,
)

USER_PAGES = f"""
SELECT * FROM (
    SELECT user_id, start_time, unnest(list_distinct(pages_visited)) AS page FROM {FIRST_SESSIONS})
WHERE user_id IS NOT NULL AND start_time IS NOT NULL
"""


def has_signal(data_dir: str) -> bool:
    """Return whether this is the learnable sample data; other inputs only test output shape."""
    return data_dir == sample_dir("sf0.01")


def split(label_expr: str, time_col: str) -> str:
    return f"""CASE WHEN {label_expr} IS NULL OR {time_col} IS NULL THEN 'unlabelled'
        WHEN {time_col} < '{SPLIT_DATE}' THEN 'train' ELSE 'test' END AS split"""


def test_approx_amount_percentiles_are_within_rank_error(spark, data_dir):
    amounts_sql = f"""SELECT {week_start('"timestamp"')} AS monday, list(amount) FROM ({EVENT_LOGS})
        WHERE event_type = 'purchase' AND isfinite(amount) AND monday IS NOT NULL GROUP BY 1"""
    amounts = {
        week: np.array(values) for week, values in run_sql(data_dir, amounts_sql)
    }
    estimates = shop.approx_amount_bounds(spark, data_dir).collect()
    expected = [
        (week, pct, len(values))
        for week, values in amounts.items()
        for pct in (5, 50, 95)
    ]
    assert sorted(row[:3] for row in estimates) == sorted(expected)
    for week, pct, count, estimate in estimates:
        assert (amounts[week] < estimate).sum() <= (pct / 100 + 0.001) * count + 1
        assert (amounts[week] <= estimate).sum() >= (pct / 100 - 0.001) * count - 1


def test_visitor_estimates_are_within_five_percent(spark, data_dir):
    users = defaultdict(list)
    for user, start, page in run_sql(data_dir, USER_PAGES):
        users[page, start.date() - timedelta(days=start.weekday())].append(user)
    estimates = shop.approx_page_visitors(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in users.items()
    )
    for page, week, _, weekly_estimate, four_week_estimate in estimates:
        weekly_users = [
            set(users.get((page, week - timedelta(weeks=lag)), [])) for lag in range(4)
        ]
        assert weekly_estimate == pytest.approx(len(weekly_users[0]), rel=0.05)
        assert four_week_estimate == pytest.approx(
            len(set.union(*weekly_users)), rel=0.05
        )


def test_high_cardinality_sketches_stay_small_and_merge_across_weeks(spark):
    week = floor(col("id") / 100_000).cast("int")
    sessions_df = spark.range(300_000).select(
        (col("id") - week * 50_000).cast("string").alias("user_id"),
        date_add(lit(date(2024, 1, 1)), week * 7)
        .cast("timestamp_ntz")
        .alias("start_time"),
        lit(["/home"]).alias("pages_visited"),
    )
    sketches_df = audience.build_weekly_visitor_sketches(sessions_df)
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    estimate = audience.estimate_visitors_between(
        sketches_df, date(2024, 1, 8), date(2024, 1, 15)
    ).first()
    assert estimate.visitors == pytest.approx(150_000, rel=0.03)


def test_audit_sample_takes_five_percent_of_each_stratum(spark, data_dir):
    sample_df = sample_reviews_for_audit(spark, data_dir)
    expected_sql = f"""SELECT moderation_status, rating, unnest(range(1, (n + 19) // 20 + 1)) AS draw_no,
        n AS stratum_size
        FROM (SELECT moderation_status, rating, count(*) AS n FROM {FIRST_REVIEWS} GROUP BY ALL)"""
    assert_matches_sql(sample_df.drop("review_id"), data_dir, expected_sql)
    reviews = run_sql(
        data_dir, f"SELECT review_id, moderation_status, rating FROM {FIRST_REVIEWS}"
    )
    sampled_rows = sample_df.select(
        "review_id", "moderation_status", "rating"
    ).collect()
    assert len(set(sampled_rows) & set(reviews)) == len(sampled_rows)


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, data_dir
):
    train_pages = defaultdict(set)
    test_pages = defaultdict(set)
    for user, start, page in run_sql(
        data_dir, f"{USER_PAGES} AND starts_with(page, '/products/')"
    ):
        (train_pages if start.date() < SPLIT_DATE else test_pages)[user].add(page)
    popularity = Counter(page for pages in train_pages.values() for page in pages)
    rows = sorted(queries.learn_recommendations(spark, data_dir).collect())
    recs_by_user = {
        user: list(ranked)
        for user, ranked in groupby(rows, key=lambda row: row.user_id)
    }

    hits = baseline_hits = 0
    for user, viewed in train_pages.items():
        unviewed = [page for page, _ in popularity.most_common() if page not in viewed]
        ranked = recs_by_user.pop(user, [])
        pages, scores = {row.page for row in ranked}, [row.score for row in ranked]
        assert [row.rank for row in ranked] == list(range(1, len(unviewed[:10]) + 1))
        assert len(pages & set(unviewed)) == len(ranked)
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
        hits += len(pages & test_pages[user])
        baseline_hits += len(set(unviewed[:10]) & test_pages[user])
    assert not recs_by_user
    assert hits >= 1.5 * baseline_hits or not has_signal(data_dir)


def test_recommendations_are_published_in_rank_order(spark, warehouse, tmp_path):
    train_visits = [
        ("a", [1], "01"),
        ("b", [1, 7], "01"),
        ("c", [2], "01"),
        ("d", [2], "01"),
    ]
    visits = [*train_visits, ("a", [7], "04")]
    sessions = [
        (
            n,
            f"s{n}",
            user,
            f"2024-{month}-01T00:00:00Z",
            None,
            [f"/products/{p}" for p in products],
        )
        for n, (user, products, month) in enumerate(visits)
    ]
    store = FileStore(spark, str(tmp_path))
    deduplicated_df = SESSIONS.first(frame(spark, SESSIONS.name, sessions))
    recommender.train_and_recommend(deduplicated_df, warehouse, store, SPLIT_DATE)
    published_df = store.read("recommendation_docs")
    recs = dict(published_df.select("user_id", "recommended_products").collect())
    assert (recs["a"], recs["b"], len(recs)) == (
        ["prod_007", "prod_002"],
        ["prod_002"],
        4,
    )
    assert_rows(warehouse.read("learned_recommendations_quality"), [(1, 1)])


def test_rejection_scores_meet_auc_threshold_on_test_split(spark, data_dir):
    scores_df = queries.predict_review_rejection(spark, data_dir)
    label_expr = "CASE moderation_status WHEN 'rejected' THEN true WHEN 'approved' THEN false END"
    expected_sql = f"""SELECT review_id, {split(label_expr, "submitted_at")}, {label_expr} AS rejected
        FROM {FIRST_REVIEWS}"""
    assert_matches_sql(scores_df.drop("score"), data_dir, expected_sql)
    assert all(0 <= row.score <= 1 for row in scores_df.collect())
    if has_signal(data_dir):
        test_df = scores_df.where("split = 'test'")
        rejected_scores, approved_scores = (
            [r.score for r in test_df.collect() if r.rejected is label]
            for label in (True, False)
        )
        auc = (
            np.sign(np.subtract.outer(rejected_scores, approved_scores)).mean() + 1
        ) / 2
        assert review_rejection.area_under_roc(test_df).first().auc == pytest.approx(
            auc
        )
        assert auc >= 0.85


def test_held_out_labels_do_not_leak_into_rejection_scores(spark, odd_dir, warehouse):
    reviews_df = read_deduplicated_documents(spark, odd_dir, REVIEWS)
    train_status = when(to_date("submitted_at") < SPLIT_DATE, col("moderation_status"))
    scores = [
        {
            row.review_id: row.score
            for row in review_rejection.train_and_score(
                df, warehouse, SPLIT_DATE
            ).collect()
        }
        for df in (
            reviews_df,
            reviews_df.withColumn(
                "moderation_status", train_status.otherwise("rejected")
            ),
        )
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-4)


def test_ticket_routing_meets_accuracy_threshold_on_test_split(spark, data_dir):
    predictions_df = queries.route_tickets(spark, data_dir)
    expected_sql = f"""SELECT ticket_id, {split("issue_type", "created_at")}, issue_type
        FROM {FIRST_TICKETS}"""
    assert_matches_sql(predictions_df.drop("predicted_type"), data_dir, expected_sql)
    rows = predictions_df.collect()
    train_labels = {row.issue_type for row in rows if row.split == "train"}
    assert {row.predicted_type for row in rows} <= train_labels
    if has_signal(data_dir):
        is_correct = [
            row.predicted_type == row.issue_type for row in rows if row.split == "test"
        ]
        assert np.mean(is_correct) >= 0.8


def test_saved_routing_model_classifies_new_tickets(spark, warehouse):
    def make_tickets(*examples):
        rows = [
            (
                n,
                f"t{n}",
                None,
                None,
                issue,
                [{"message": message}],
                "2024-01-01T00:00:00Z",
            )
            for n, (issue, message) in enumerate(examples)
        ]
        return TICKETS.first(frame(spark, TICKETS.name, rows))

    # The messages are synthetic test data.
    train_df = make_tickets(
        *[("payment", "Card declined"), ("delivery", "Посылка опаздывает")] * 3
    )
    ticket_routing.train_and_route(train_df, warehouse, SPLIT_DATE)
    new_tickets_df = make_tickets((None, "где ПОСЫЛКА?"), (None, "my card..."))
    tokenized_df = new_tickets_df.withColumn(
        "tokens", ticket_routing.tokenize_first_message()
    )
    routed_df = ticket_routing.route(
        tokenized_df, warehouse.read(ticket_routing.MODEL_TABLE)
    )
    expected = [("t0", "delivery"), ("t1", "payment")]
    assert_rows(routed_df.select("ticket_id", "predicted_type"), expected)


def test_resolution_time_predictions_beat_median_baseline(spark, data_dir):
    predictions_df = queries.predict_resolution_hours(spark, data_dir)
    hours_expr = f"""CASE WHEN status IN ('resolved', 'closed') AND updated_at >= created_at
        THEN {seconds_between("created_at", "updated_at")} / 3600 END"""
    expected_sql = f"""SELECT ticket_id, {split(hours_expr, "created_at")}, {hours_expr} AS actual_hours
        FROM {LATEST_TICKETS}"""
    assert_matches_sql(predictions_df.drop("predicted_hours"), data_dir, expected_sql)
    rows = predictions_df.collect()
    assert all(0 <= row.predicted_hours < math.inf for row in rows)
    if has_signal(data_dir):
        median = np.median([row.actual_hours for row in rows if row.split == "train"])
        actual, predicted = np.array([row[2:] for row in rows if row.split == "test"]).T
        assert (
            np.abs(actual - predicted).mean() <= 0.85 * np.abs(actual - median).mean()
        )


def test_user_segments_have_low_within_cluster_variance(spark, data_dir):
    users_df = queries.segment_users(spark, data_dir)
    expected_sql = f"""SELECT user_id, count(*) AS sessions,
            avg({seconds_between("start_time", "end_time")} / 60) AS mean_minutes,
            avg(coalesce(len(pages_visited), 0)) AS mean_pages,
            avg((list_contains(pages_visited, '/checkout') IS TRUE)::INT) AS checkout_share
        FROM {FIRST_SESSIONS} WHERE user_id IS NOT NULL AND end_time >= start_time GROUP BY 1"""
    assert_matches_sql(users_df.drop("segment"), data_dir, expected_sql)
    rows = users_df.collect()
    segments = np.array([row.segment for row in rows])
    assert set(segments) <= {0, 1, 2, 3}
    if has_signal(data_dir):
        features = np.array([[*np.log1p(row[1:4]), row.checkout_share] for row in rows])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(4)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
        assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (
            features**2
        ).sum()


def test_forecasts_beat_previous_day_and_room_mean_baselines(spark, data_dir):
    forecasts_df = queries.forecast_room_temperature(spark, data_dir)
    expected_sql = f"""
        WITH daily AS (SELECT room_id, date, avg(temp) AS temp FROM ({CLEAN_READINGS}) GROUP BY ALL)
        SELECT today.room_id, today.date, eve.temp AS previous_temp, today.temp AS actual_temp
        FROM daily AS today JOIN daily AS eve ON eve.room_id = today.room_id
        WHERE eve.date = today.date - 1 AND today.date >= '{SPLIT_DATE}'"""
    assert_matches_sql(forecasts_df.drop("forecast_temp"), data_dir, expected_sql)
    previous, actual, forecast = (
        np.array([row[2:] for row in forecasts_df.collect()]).reshape(-1, 3).T
    )
    assert np.isfinite(forecast).all()
    if has_signal(data_dir):
        assert np.linalg.norm(actual - forecast) <= 0.95 * np.linalg.norm(
            actual - previous
        )
        room_means_sql = f"""SELECT room_id, avg(temp) FROM (SELECT room_id, date, avg(temp) AS temp
            FROM ({CLEAN_READINGS}) WHERE date < '{SPLIT_DATE}' GROUP BY ALL) GROUP BY ALL"""
        means = dict(run_sql(data_dir, room_means_sql))
        rows = [r for r in forecasts_df.collect() if r.room_id in means]
        errors = [
            (r.actual_temp - r.forecast_temp, r.actual_temp - means[r.room_id])
            for r in rows
        ]
        model_error, baseline_error = np.linalg.norm(errors, axis=0)
        assert model_error <= 0.95 * baseline_error


def test_weekly_themes_cover_every_complaint(spark, data_dir):
    by_week = queries.complaint_themes(spark, data_dir).groupBy("week_start")
    expected_sql = f"""SELECT {week_start("time")} AS week_start, count(ticket_id) AS tickets,
            count(review_id) AS reviews, 1::DOUBLE AS share
        FROM (SELECT ticket_id, created_at AS time FROM {LATEST_TICKETS} UNION ALL BY NAME
            SELECT review_id, submitted_at AS time FROM {FIRST_REVIEWS} WHERE rating IN (1, 2))
        GROUP BY 1"""
    sum_exprs = (F.sum(name).alias(name) for name in ("tickets", "reviews", "share"))
    assert_matches_sql(by_week.agg(*sum_exprs), data_dir, expected_sql)


def test_unsupervised_themes_align_with_issue_types(spark, warehouse):
    tickets_df = read_deduplicated_documents(spark, sample_dir("sf0.01"), TICKETS)
    complaints_df = themes.extract_complaints(
        tickets_df, read_deduplicated_documents(spark, sample_dir("sf0.01"), REVIEWS)
    )
    issue_types = dict(
        tickets_df.dropna(subset="issue_type")
        .select("ticket_id", "issue_type")
        .collect()
    )
    counts_by_theme = defaultdict(Counter)
    for row in themes.train_and_assign(complaints_df, warehouse).collect():
        if row.source_id in issue_types:
            counts_by_theme[row.theme][issue_types[row.source_id]] += 1
    majority_label_count = sum(
        max(counts.values()) for counts in counts_by_theme.values()
    )
    assert majority_label_count >= 1.5 * max(Counter(issue_types.values()).values())


def test_frequent_term_is_a_theme_keyword_and_empty_document_has_no_theme(
    spark, warehouse
):
    rare_tokens = [
        [f"w{doc_id}x{term_id}" for term_id in range(600)] for doc_id in range(5)
    ]
    tokens = [["outage", "again"]] * 30 + [["parcel", "late"]] * 10 + rare_tokens + [[]]
    rows = [
        ("ticket", str(doc_id), None, doc_tokens)
        for doc_id, doc_tokens in enumerate(tokens)
    ]
    schema = "source string, source_id string, week_start date, tokens array<string>"
    result_df = themes.train_and_assign(frame(spark, schema, rows), warehouse, themes=3)
    assignments = {
        int(row.source_id): (row.theme, row.key_words) for row in result_df.collect()
    }
    assert "outage" in assignments[0][1] and assignments.pop(45) == (None, None)
    assert all(theme and keywords for theme, keywords in assignments.values())


@pytest.mark.parametrize(
    "lengths", [[0, 1, 2, 5, 9, 17, 70] * 30, [3, 0]], ids=["many", "two"]
)
def test_themes_match_spark_ml_lda_without_its_per_document_updates(
    spark, warehouse, lengths
):
    rng = np.random.default_rng(1)
    tokens = [
        [f"w{n % 3}x{w}" for w in rng.zipf(1.3, size)] for n, size in enumerate(lengths)
    ]
    corpus_df = frame(spark, "source_id int, tokens array<string>", enumerate(tokens))
    corpus_df = corpus_df.repartition(
        spark.sparkContext.defaultParallelism, "source_id"
    )
    corpus_df = corpus_df.sortWithinPartitions("source_id")
    with mock.patch.object(LDA, "_fit", autospec=True, side_effect=LDA._fit) as fit_spy:
        themes.train_and_assign(corpus_df, warehouse, themes=3, seed=5)
    assert not any(call.args[0].getMaxIter() for call in fit_spy.call_args_list)
    expected_model = LDA(
        k=3,
        seed=5,
        maxIter=20,
        subsamplingRate=1.0,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
        topicConcentration=1e-3,
        learningOffset=1e-3,
    ).fit(build_hashing_tf().transform(corpus_df))
    saved_topics = load_model(warehouse, themes.MODEL_NAME).stages[-1].topicsMatrix()
    np.testing.assert_allclose(
        saved_topics.toArray(), expected_model.topicsMatrix().toArray(), rtol=1e-5
    )


def test_resolution_time_predictions_can_exceed_one_year(spark, tmp_path):
    ticket = (
        1,
        "a",
        None,
        "closed",
        "refund",
        [],
        "2021-01-01T00:00:00Z",
        "2023-01-01T00:00:00Z",
    )
    data_dir = write_data_dir(tmp_path, ticket_docs=[ticket])
    predictions_df = queries.predict_resolution_hours(spark, data_dir)
    assert_rows(predictions_df.select("predicted_hours"), [(2 * 365 * 24.0,)])


def test_recommends_co_viewed_products_far_apart_in_a_session(spark, tmp_path):
    niche_products = list(range(100, 140))
    popular_products = list(range(12))
    visits = [niche_products] * 3 + [niche_products[:30]] + [popular_products] * 9
    sessions = [
        (
            n,
            f"s{n}",
            f"u{n}",
            "2024-01-01T00:00:00Z",
            None,
            [f"/products/{p}" for p in products],
        )
        for n, products in enumerate(visits)
    ]
    recs_df = queries.learn_recommendations(
        spark, write_data_dir(tmp_path, session_docs=sessions)
    )
    expected = [(f"/products/{product}",) for product in niche_products[30:]]
    assert_rows(recs_df.where("user_id = 'u3'").select("page"), expected)


def test_models_handle_a_single_minimal_training_example(spark, tmp_path):
    train_time = "2024-01-01T00:00:00Z"
    test_time = "2024-04-01T00:00:00Z"
    days = ["1-1-2024", "2-1-2024", "1-4-2024", "2-4-2024"]
    data_dir = write_data_dir(
        tmp_path,
        review_docs=[(1, "a", *[None] * 4, "rejected", None, train_time), (2, "b")],
        ticket_docs=[
            (1, "a", None, "closed", "refund", [], train_time, train_time),
            (2, "b", *[None] * 4, test_time),
        ],
        session_docs=[(1, "s", "u", train_time, train_time)],
        sensor_readings=[("r", "Hall", f"{day} 0:0", 20, "In") for day in days],
    )
    for query, column, expected in [
        (queries.predict_review_rejection, "score", [1.0, 1.0]),
        (queries.route_tickets, "predicted_type", ["refund", "refund"]),
        (queries.predict_resolution_hours, "predicted_hours", [0.0, 0.0]),
        (queries.segment_users, "segment", [0]),
        (queries.forecast_room_temperature, "forecast_temp", [20.0]),
        (queries.complaint_themes, "theme", [None, None]),
    ]:
        assert_rows(query(spark, data_dir).select(column), zip(expected))
