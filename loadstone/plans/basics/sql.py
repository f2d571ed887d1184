"""DuckDB SQL defining the expected results of the basic tabular queries."""

from loadstone.plans.documents.sql import USER_SESSIONS, array_join_sql
from loadstone.plans.sensors.sql import CLEAN_READINGS, INDOOR_READINGS
from loadstone.plans.sql_fragments import (
    FIRST_SESSIONS,
    FIRST_TICKETS,
    to_money,
    parse_day_first_timestamp,
    round_half_even,
    parse_iso_timestamp,
    normalize_text,
    seconds_between,
)
from loadstone.sources.datasets import SCHEMAS

_CUTOFF = f"(SELECT max(date) - 3 FROM ({CLEAN_READINGS}))"

SENSOR_EXPORT = "SELECT * FROM sensor_readings"
STORED_READINGS = "SELECT * FROM stored_readings"
SESSION_DOCUMENTS = "SELECT * FROM session_docs"
REVIEW_DOCUMENTS = "SELECT * FROM review_docs"
STORED_AND_CLEANED_READINGS = (
    f"{STORED_READINGS} UNION ALL SELECT * FROM ({CLEAN_READINGS})"
)
READINGS_BEFORE_CUTOFF = f"{STORED_READINGS} WHERE (date >= {_CUTOFF}) IS NOT TRUE"
TEMPERATURE_COUNTS = f"""
SELECT ({parse_day_first_timestamp("noted_date")})::DATE AS date, temp, count(*) AS readings
FROM ({INDOOR_READINGS}) GROUP BY 1, 2
"""

TRIMMED_READINGS = f"""
SELECT *, quantile_cont(temp, 0.05) OVER () AS p5, quantile_cont(temp, 0.95) OVER () AS p95
FROM ({INDOOR_READINGS}) QUALIFY temp BETWEEN p5 AND p95
"""
TRAILING_READINGS = f"SELECT * FROM ({CLEAN_READINGS}) WHERE date >= {_CUTOFF}"
FLAT_EVENTS = "SELECT * EXCLUDE (details), details.* FROM event_docs"
RENAMED_EVENTS = f"SELECT * EXCLUDE (code), code AS error_code FROM ({FLAT_EVENTS})"
TICKETS_WITHOUT_MESSAGES = "SELECT * EXCLUDE (doc_seq, messages) FROM ticket_docs"
READINGS_AS_UPLOADS = (
    "SELECT NULL::BIGINT AS file_id, NULL::INT AS line_no, * FROM sensor_readings"
)
EVENT_PATHS = (
    "SELECT event_id, details.page, details.code AS error_code FROM event_docs"
)

INDOOR_PERCENTILES = f"""
SELECT nullif(count(temp), 0) AS value_count, quantile_cont(temp, 0.05) AS p5,
    quantile_cont(temp, 0.5) AS p50, quantile_cont(temp, 0.95) AS p95
FROM ({INDOOR_READINGS})
"""
DAILY_MEANS = f"""
SELECT date, avg(temp) AS avg_temp FROM ({CLEAN_READINGS}) WHERE date IS NOT NULL GROUP BY 1
"""
ROUNDED_DAILY_MEANS = (
    f"SELECT date, {round_half_even('avg_temp')} AS avg_temp FROM ({DAILY_MEANS})"
)
HOTTEST_DAYS = f"""
SELECT *, (row_number() OVER (ORDER BY avg_temp DESC, date))::INT AS rank
FROM ({ROUNDED_DAILY_MEANS}) QUALIFY rank <= 5
"""
COLDEST_DAYS = f"""
SELECT *, (row_number() OVER (ORDER BY avg_temp, date))::INT AS rank
FROM ({ROUNDED_DAILY_MEANS}) QUALIFY rank <= 5
"""
TICKET_COUNTS = f"""
SELECT status, issue_type, count(*) AS tickets FROM {FIRST_TICKETS}
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""
USER_TOTALS = f"""
SELECT user_id, sum(session_duration_minutes::DECIMAL(18,2)) AS minutes,
    sum(pages_visited_count)::BIGINT AS pages
FROM ({USER_SESSIONS}) GROUP BY 1
"""
FIRST_AND_LAST_SESSIONS = f"""
SELECT user_id, min(start_time) AS first_session, max(start_time) AS last_session
FROM {FIRST_SESSIONS} GROUP BY 1
"""
MOST_FREQUENT_DEVICES = f"""
SELECT user_id, mode(device ORDER BY device) AS device FROM {FIRST_SESSIONS} GROUP BY 1
"""
OPEN_TICKETS = f"""
SELECT issue_type, count(*) FILTER (status = 'open') AS open_tickets FROM {FIRST_TICKETS} GROUP BY 1
"""
FIRST_REVIEW_DOCUMENTS = f"""
{REVIEW_DOCUMENTS} QUALIFY doc_seq = min(doc_seq) OVER (PARTITION BY review_id)
"""
DATASET_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SCHEMAS
)

SEARCH_TERMS = (
    f"SELECT doc_seq, {normalize_text('details.query')} AS term FROM event_docs"
)
MESSAGE_COUNTS = "SELECT doc_seq, len(messages)::INT AS message_count FROM ticket_docs"
PRODUCT_LISTS = f"""
SELECT doc_seq, {array_join_sql("recommended_products")} AS products FROM recommendation_docs
"""
FLAG_LISTS = f"SELECT doc_seq, coalesce({array_join_sql('flags')}, '') AS flags_list FROM review_docs"
READING_TIMES = f"""
SELECT id, noted_date, {parse_day_first_timestamp("noted_date")} AS noted_at FROM sensor_readings
"""
EVENT_TIMES = f"""SELECT doc_seq, "timestamp", {parse_iso_timestamp('"timestamp"')} AS utc FROM event_docs"""
READING_DATES = "SELECT id, noted_date::DATE AS noted_on, date FROM stored_readings"
ROOM_CUTOFFS = """
SELECT room_id, max(date) AS max_date, max(date) - 3 AS cutoff FROM stored_readings GROUP BY 1
"""
SESSION_DURATIONS = f"""
SELECT doc_seq, length / 60 AS minutes, length / 3600 AS hours
FROM (SELECT *, {seconds_between(parse_iso_timestamp("start_time"), parse_iso_timestamp("end_time"))} AS length FROM session_docs)
"""
DECIMAL_SESSION_HOURS = f"""
SELECT doc_seq, {to_money("hours")}::DECIMAL(18,2) AS hours FROM ({SESSION_DURATIONS})
"""
