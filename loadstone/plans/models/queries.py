"""Run the model jobs end to end on a data directory, writing outputs to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.documents.collections import REVIEWS, SESSIONS, TICKETS
from loadstone.plans.documents.queries import documents, read_deduplicated_documents
from loadstone.plans.models import (
    recommender,
    resolution_time,
    review_rejection,
    room_forecast,
    themes,
    ticket_routing,
    user_segments,
)
from loadstone.plans.sensors.queries import cleaned_readings
from loadstone.session import create_scratch_dir
from loadstone.sources.documents import FileStore
from loadstone.sources.warehouse import Warehouse

SPLIT_DATE = date(2024, 3, 11)


def learn_recommendations(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Recommend ten product pages per user that only other users have viewed, ranked by score."""
    sessions = read_deduplicated_documents(spark, data_dir, SESSIONS)
    store = FileStore(spark, create_scratch_dir(spark))
    return recommender.train_and_recommend(
        sessions, Warehouse.scratch(spark), store, split_date
    )


def predict_review_rejection(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Predict each review's rejection probability."""
    reviews = read_deduplicated_documents(spark, data_dir, REVIEWS)
    return review_rejection.train_and_score(
        reviews, Warehouse.scratch(spark), split_date
    )


def route_tickets(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Predict each ticket's issue type from its first message."""
    tickets = read_deduplicated_documents(spark, data_dir, TICKETS)
    return ticket_routing.train_and_route(tickets, Warehouse.scratch(spark), split_date)


def predict_resolution_hours(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Predict each ticket's resolution time in hours."""
    tickets = _read_latest_tickets(spark, data_dir)
    return resolution_time.train_and_predict(
        tickets, Warehouse.scratch(spark), split_date
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's session metrics and assign one of four segments."""
    sessions = read_deduplicated_documents(spark, data_dir, SESSIONS)
    return user_segments.train_and_segment(sessions, Warehouse.scratch(spark))


def forecast_room_temperature(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Return each room's one-day-ahead forecast and actual mean, from the split date onward."""
    readings = cleaned_readings(spark, data_dir)
    return room_forecast.train_and_forecast(
        readings, Warehouse.scratch(spark), split_date
    )


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of tickets and low-rated reviews by week, with their keywords."""
    reviews = read_deduplicated_documents(spark, data_dir, REVIEWS)
    complaints = themes.extract_complaints(
        _read_latest_tickets(spark, data_dir), reviews
    )
    return themes.aggregate_by_week(
        themes.train_and_assign(complaints, Warehouse.scratch(spark))
    )


def _read_latest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return TICKETS.keep_latest(TICKETS.versions(documents(spark, data_dir, TICKETS)))
