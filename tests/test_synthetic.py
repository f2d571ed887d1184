"""Synthetic documents match the declared schemas and value ranges, and are deterministic."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, size

from loadstone.plans.documents import quality, synthetic
from loadstone.plans.documents.collections import COLLECTIONS
from loadstone.plans.documents.synthetic import ShopConfig
from tests.support import frame


def minutes_between(start: str, end: str) -> float:
    return (datetime.fromisoformat(end) - datetime.fromisoformat(start)) / timedelta(
        minutes=1
    )


def lengths_of_distinct(arrays) -> set[int]:
    arrays = list(arrays)
    assert all(len(set(values)) == len(values) for values in arrays)
    return set(map(len, arrays))


@pytest.mark.parametrize(
    "collection", COLLECTIONS, ids=lambda collection: collection.name
)
def test_collections_are_valid_and_sized_by_scale_factor(spark, collection):
    df = synthetic.generate_collections(spark, scale=2)[collection.name]
    assert df.dtypes == frame(spark, collection.name, []).dtypes
    num_docs = 2 * synthetic.DEFAULT_COUNTS[collection.name]
    agg_exprs = (
        F.count("*"),
        count_distinct(collection.key),
        count_if(size("broken_rules") > 0),
    )
    assert quality.with_rule_violations(collection, df).agg(*agg_exprs).first() == (
        num_docs,
        num_docs,
        0,
    )


def test_output_depends_on_seed_not_partitioning(spark, monkeypatch):
    baseline_rows = synthetic.tickets(spark, ShopConfig(), 60).collect()
    monkeypatch.setattr(synthetic, "DOCUMENTS_PER_TASK", 2)
    assert synthetic.tickets(spark, ShopConfig(), 60).collect() == baseline_rows
    assert synthetic.tickets(spark, ShopConfig(seed=1), 60).collect() != baseline_rows


def test_sessions_end_within_period_and_sample_pages_uniformly(spark):
    config = ShopConfig(users=1200, products=4, end=datetime(2024, 1, 1, 6))
    sessions = synthetic.sessions(spark, config, 10_001).collect()
    assert {sessions[0].session_id, sessions[-1].session_id} == {
        "sess_0001",
        "sess_10001",
    }
    assert {len(session.user_id) for session in sessions} == {
        len("user_001"),
        len("user_1000"),
    }
    durations = [
        minutes_between(session.start_time, session.end_time) for session in sessions
    ]
    assert (min(durations), max(durations)) == (1, 120)
    max_end_time = max(datetime.fromisoformat(session.end_time) for session in sessions)
    assert max_end_time == config.end.replace(tzinfo=UTC)
    assert lengths_of_distinct(session.pages_visited for session in sessions) == set(
        range(1, 9)
    )
    assert lengths_of_distinct(session.actions for session in sessions) == set(
        range(1, 8)
    )
    entry_page_counts = Counter(session.pages_visited[0] for session in sessions)
    assert len(entry_page_counts) == 10 and all(
        850 < count < 1150 for count in entry_page_counts.values()
    )


def test_event_detail_fields_match_event_type(spark):
    events = synthetic.events(spark, ShopConfig(), 1000).collect()
    extra_fields_by_type = {
        "click": {"element"},
        "purchase": {"product_id", "amount"},
        "search": {"query"},
        "error": {"code"},
    }
    for event in events:
        non_null_fields = {
            name for name, value in event.details.asDict().items() if value is not None
        }
        assert non_null_fields == {"page"} | extra_fields_by_type.get(
            event.event_type, set()
        )
        assert 100 <= (event.details.amount or 100) <= 50_000
    assert len({event.event_type for event in events}) == 7


def test_ticket_messages_alternate_senders_and_end_at_updated_at(spark):
    tickets = synthetic.tickets(spark, ShopConfig(), 300).collect()
    assert {len(ticket.messages) for ticket in tickets} == {1, 2, 3, 4, 5}
    for ticket in tickets:
        senders = [message.sender for message in ticket.messages]
        assert senders == (["user", "support"] * 3)[: len(senders)]
        timestamps = [
            ticket.created_at,
            *(message.timestamp for message in ticket.messages),
        ]
        assert all(5 <= minutes_between(*pair) <= 120 for pair in pairwise(timestamps))
        assert ticket.updated_at == timestamps[-1]


def test_arrays_have_no_duplicates_even_with_few_products(spark):
    def get_recommendation_lengths(config):
        documents = synthetic.recommendations(spark, config, config.users).collect()
        return lengths_of_distinct(
            document.recommended_products for document in documents
        )

    assert get_recommendation_lengths(ShopConfig()) == set(range(3, 11))
    assert get_recommendation_lengths(ShopConfig(products=2)) == {2}
    reviews = synthetic.reviews(spark, ShopConfig(), 400).collect()
    assert lengths_of_distinct(review.flags for review in reviews) == {0, 1, 2, 3}
