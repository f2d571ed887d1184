"""Definitions and deduplication rules for the five document collections."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from loadstone.functions.times import parse_iso_time
from loadstone.operators.dedup import keep_first
from loadstone.sources.datasets import SCHEMAS
from loadstone.sources.warehouse import TableSpec

# Allowed values for each categorical field.
CATEGORIES = {
    "device": ["mobile", "desktop", "tablet"],
    "event_type": [
        "click",
        "scroll",
        "purchase",
        "search",
        "page_view",
        "form_submit",
        "error",
    ],
    "status": ["open", "in_progress", "resolved", "closed"],
    "issue_type": ["payment", "delivery", "product_defect", "account", "refund"],
    "moderation_status": ["pending", "approved", "rejected"],
}


@dataclass(frozen=True)
class Collection:
    """A collection's name, business key and top-level ISO timestamp fields, earliest first.

    The store does not enforce the key: it may be null, and duplicates may have conflicting values.
    """

    name: str
    key: str
    time_fields: tuple[str, ...]

    def unkeyed(self, documents: DataFrame) -> DataFrame:
        """Return the documents with a null key, unchanged."""
        return documents.where(col(self.key).isNull())

    def unkeyed_table(self, table_name: str) -> TableSpec:
        """Return the quarantine table spec for the :meth:`unkeyed` documents of ``table_name``."""
        return TableSpec(f"{table_name}_unkeyed", SCHEMAS[self.name])

    def versions(self, documents: DataFrame) -> DataFrame:
        """Return all documents with a non-null key, with timestamps parsed to UTC.

        ``unreadable_times`` counts each document's non-null timestamps that failed to parse.
        """
        # Evaluated twice: on the raw strings, then on the parsed timestamps.
        non_null_count = sum(
            col(name).isNotNull().cast("int") for name in self.time_fields
        )
        parsed_times = {name: parse_iso_time(name) for name in self.time_fields}
        return (
            documents.where(col(self.key).isNotNull())
            .withColumns({**parsed_times, "unreadable_times": non_null_count})
            .withColumn("unreadable_times", col("unreadable_times") - non_null_count)
        )

    def first(self, documents: DataFrame) -> DataFrame:
        """Deduplicate :meth:`versions` by key, keeping the first document ingested."""
        return self.keep_first(self.versions(documents))

    def keep_first(self, versions: DataFrame) -> DataFrame:
        """Keep the first version ingested per key. Prune columns first to reduce shuffle size."""
        return keep_first(versions, [self.key], ["doc_seq"])

    def keep_latest(self, versions: DataFrame) -> DataFrame:
        """Keep the latest version per key, ordered by the last timestamp field.

        Null timestamps count as oldest. Ties are broken by the highest ``doc_seq``.
        """
        newest_first = [desc_nulls_last(self.time_fields[-1]), desc("doc_seq")]
        return keep_first(versions, [self.key], newest_first)


SESSIONS = Collection("session_docs", "session_id", ("start_time", "end_time"))
EVENTS = Collection("event_docs", "event_id", ("timestamp",))
TICKETS = Collection("ticket_docs", "ticket_id", ("created_at", "updated_at"))
RECOMMENDATIONS = Collection("recommendation_docs", "user_id", ("last_updated",))
REVIEWS = Collection("review_docs", "review_id", ("submitted_at",))

COLLECTIONS = (SESSIONS, EVENTS, TICKETS, RECOMMENDATIONS, REVIEWS)
