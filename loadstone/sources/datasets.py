"""Schemas and a Parquet reader for the input datasets."""

from pyspark.sql import DataFrame, SparkSession

RAW_FILE_SCHEMA = "file_id bigint, body string"

SCHEMAS = {
    "sensor_readings": "id string, room_id string, noted_date string, temp int, out_in string",
    "stored_readings": (
        "id string, room_id string, noted_date timestamp_ntz, temp int, out_in string, date date"
    ),
    "session_docs": (
        "doc_seq bigint, session_id string, user_id string, start_time string, end_time string, "
        "pages_visited array<string>, device string, actions array<string>"
    ),
    "event_docs": (
        "doc_seq bigint, event_id string, timestamp string, event_type string, "
        "details struct<page: string, element: string, product_id: string, amount: double, "
        "query: string, code: int>"
    ),
    "ticket_docs": (
        "doc_seq bigint, ticket_id string, user_id string, status string, issue_type string, "
        "messages array<struct<sender: string, message: string, timestamp: string>>, "
        "created_at string, updated_at string"
    ),
    "recommendation_docs": (
        "doc_seq bigint, user_id string, recommended_products array<string>, last_updated string"
    ),
    "review_docs": (
        "doc_seq bigint, review_id string, user_id string, product_id string, review_text string, "
        "rating int, moderation_status string, flags array<string>, submitted_at string"
    ),
    "nutrition_files": RAW_FILE_SCHEMA,
    "pet_files": RAW_FILE_SCHEMA,
    "sensor_files": RAW_FILE_SCHEMA,
    "event_lines": "line_id bigint, line string",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
