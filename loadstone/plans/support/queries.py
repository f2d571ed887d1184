"""End-to-end support and moderation queries that read a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.documents.collections import REVIEWS, SESSIONS, TICKETS
from loadstone.plans.documents.queries import documents, read_deduplicated_documents
from loadstone.plans.support import moderation, tickets
from loadstone.sources.warehouse import Warehouse


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 table of ticket status history."""
    history = tickets.build_status_history(documents(spark, data_dir, TICKETS))
    return Warehouse.scratch(spark).rebuild("ticket_status_history", history).read()


def flatten_ticket_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with one row per message in each ticket's latest version."""
    table = Warehouse.scratch(spark).table(tickets.MESSAGES)
    table.replace(tickets.messages(documents(spark, data_dir, TICKETS)))
    return table.read()


def support_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 95th percentile first response time per week and issue type."""
    return tickets.compute_response_times(documents(spark, data_dir, TICKETS))


def support_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, finished and outstanding tickets per issue type and day."""
    return tickets.compute_daily_backlog(documents(spark, data_dir, TICKETS))


def session_before_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to its user's latest session as of ticket creation."""
    sessions = documents(spark, data_dir, SESSIONS)
    return tickets.with_last_session(documents(spark, data_dir, TICKETS), sessions)


def mart_moderation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data mart of moderation outcomes per flag."""
    mart = moderation.aggregate_outcomes_by_flag(
        read_deduplicated_documents(spark, data_dir, REVIEWS)
    )
    return Warehouse.scratch(spark).rebuild("dm_moderation_outcomes", mart).read()


def sample_reviews_for_audit(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic 5% sample of reviews, stratified by moderation status and rating."""
    return moderation.sample_for_audit(
        read_deduplicated_documents(spark, data_dir, REVIEWS), seed
    )
