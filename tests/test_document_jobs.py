"""Test quarantining, reporting, idempotency and crash recovery in the document jobs."""

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import concat, lit

from loadstone.operators.splitting import split_by_hash, split_by_range
from loadstone.plans.documents import incremental, quality, queries, sql
from loadstone.plans.documents.collections import REVIEWS, SESSIONS, TICKETS
from loadstone.plans.documents.marts import SUPPORT_EFFICIENCY, USER_ACTIVITY
from loadstone.plans.documents.refresh import refresh
from loadstone.plans.documents.replication import (
    MODERATION_QUEUE,
    USER_SESSIONS,
    Replica,
    ReplicationReport,
)
from loadstone.sources.datasets import read_dataset
from loadstone.sources.documents import FileStore
from loadstone.sources.warehouse import Table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    frame,
    reopen_warehouse,
    run_sql,
    stop_at,
)


def test_replication_reports_invalid_values_and_quarantines_null_keys(spark, warehouse):
    sessions = [
        {"doc_seq": 1, "session_id": "a", "start_time": "soon", "end_time": "later"},
        {
            "doc_seq": 2,
            "session_id": "a",
            "start_time": "unreadable, but in a dropped copy",
        },
        {"doc_seq": 3, "session_id": "b"},
        {"doc_seq": 4, "pages_visited": ["/home"]},
    ]
    for _ in range(2):
        report = USER_SESSIONS.replicate(
            frame(spark, SESSIONS.name, sessions), warehouse
        )
        assert report == ReplicationReport(
            "user_sessions", 2, null_keys=1, unreadable_times=2
        )
    quarantined_df = warehouse.read("user_sessions_unkeyed")
    assert_rows(quarantined_df.select("doc_seq", "pages_visited"), [(4, ["/home"])])


def test_interrupted_refresh_completes_on_restart_with_sorted_marts(
    spark, odd_dir, warehouse
):
    store = FileStore(spark, odd_dir, format="parquet")
    with stop_at(Replica, "replicate"), pytest.raises(Stopped):
        refresh(store, warehouse)
    assert_matches_sql(
        refresh(store, reopen_warehouse(warehouse)), odd_dir, sql.WAREHOUSE_ROW_COUNTS
    )
    for mart, expected_sql in [
        (USER_ACTIVITY, f"{sql.USER_ACTIVITY} ORDER BY 2 DESC, 1 NULLS LAST"),
        (
            SUPPORT_EFFICIENCY,
            f"{sql.SUPPORT_EFFICIENCY} ORDER BY 1 NULLS LAST, 2 NULLS LAST",
        ),
    ]:
        assert mart.read_sorted(warehouse).collect() == run_sql(odd_dir, expected_sql)


def test_missing_collection_does_not_block_other_collections(
    spark, tmp_path, warehouse
):
    store = FileStore(spark, str(tmp_path))
    store.replace(SESSIONS.name, frame(spark, SESSIONS.name, [(1, "s", "u")]))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh(store, warehouse)
    assert warehouse.read(USER_ACTIVITY.name).count() == 1


def test_preview_returns_sample_rows_from_each_table(spark, data_dir):
    preview_rows = queries.preview_tables(spark, data_dir).collect()
    for table, table_sql, key, limit in [
        ("user_sessions", sql.USER_SESSIONS, "session_id", 3),
        ("support_tickets", sql.SUPPORT_TICKETS, "ticket_id", 3),
        ("event_logs", sql.EVENT_LOGS, "event_id", 3),
        ("dm_user_activity", sql.USER_ACTIVITY, "user_id", 5),
    ]:
        keys = {row[0] for row in run_sql(data_dir, table_sql)}
        rows = [row for row in preview_rows if row.table_name == table]
        assert sorted(row.row_no for row in rows) == list(
            range(1, min(limit, len(keys)) + 1)
        )
        assert len({row.row_key for row in rows} & keys) == len(rows)
        assert all(json.loads(row.row_json)[key] == row.row_key for row in rows)


def test_key_violation_rejects_load_and_leaves_target_unchanged(spark, warehouse):
    valid_df = frame(spark, REVIEWS.name, [(1, "a")])
    assert_rows(quality.load_if_keyed(REVIEWS, valid_df, warehouse), [])
    violations_df = quality.load_if_keyed(
        REVIEWS, frame(spark, REVIEWS.name, [(2, None)]), warehouse
    )
    assert_rows(violations_df, [(REVIEWS.name, None, "null", 1, 2, 2)])
    assert_rows(warehouse.read(REVIEWS.name).select("review_id"), [("a",)])


def test_validation_writes_each_document_once_as_passed_or_quarantined(
    spark, odd_dir, tmp_path
):
    documents_df = read_dataset(spark, odd_dir, TICKETS.name)
    violation_counts = quality.validate(TICKETS, documents_df, str(tmp_path))
    violations = [
        row[1:]
        for row in run_sql(odd_dir, sql.RULE_VIOLATIONS)
        if row[0] == TICKETS.name
    ]
    assert violation_counts == Counter(rule for _, rule in violations)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/{TICKETS.name}").select("doc_seq", "verdict"),
        [
            (
                row.doc_seq,
                "quarantined" if row.doc_seq in dict(violations) else "passed",
            )
            for row in documents_df.collect()
        ],
    )


def test_crash_between_append_and_watermark_update_creates_no_duplicates(
    spark, odd_dir, warehouse
):
    reviews_df = read_dataset(spark, odd_dir, REVIEWS.name)
    first_batch_df, *_ = split_by_range(reviews_df, "doc_seq")
    incremental.append_new_documents(MODERATION_QUEUE, first_batch_df, warehouse)
    with stop_at(Table, "append"), pytest.raises(Stopped):
        incremental.append_new_documents(MODERATION_QUEUE, reviews_df, warehouse)
    assert (
        incremental.append_new_documents(
            MODERATION_QUEUE, reviews_df, reopen_warehouse(warehouse)
        )
        == 0
    )

    below_watermark_df = reviews_df.withColumn(
        "review_id", concat("review_id", lit("-unseen"))
    )
    assert (
        incremental.append_new_documents(
            MODERATION_QUEUE, below_watermark_df, warehouse
        )
        == 0
    )
    table = warehouse.table(incremental.get_append_table_spec(MODERATION_QUEUE))
    assert_matches_sql(table.read(), odd_dir, sql.APPENDED_REVIEWS)


def test_upserts_are_order_independent_and_idempotent(spark, odd_dir, warehouse):
    documents_df = read_dataset(spark, odd_dir, TICKETS.name)
    batches = split_by_hash(documents_df)
    upsert_results = [
        incremental.LatestTicketsTable(reopen_warehouse(warehouse)).upsert(batch)
        for batch in batches
    ]
    tickets = incremental.LatestTicketsTable(warehouse)
    replay_result = tickets.upsert(batches[0])
    assert (replay_result.inserted, replay_result.updated) == (0, 0)
    assert upsert_results[0].updated == 0 < upsert_results[1].updated
    assert (
        sum(result.inserted for result in upsert_results)
        == tickets.table.read().count()
    )
    assert_matches_sql(tickets.table.read(), odd_dir, sql.LATEST_SUPPORT_TICKETS)
    quarantined_df = warehouse.read("support_tickets_latest_unkeyed")
    assert quarantined_df.count() == TICKETS.unkeyed(documents_df).count() > 0
