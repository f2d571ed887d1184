"""DuckDB reference queries for the streaming jobs' results once all input is processed.

Jobs that maintain a batch job's table are validated against that batch job's SQL.
"""

from loadstone.plans.documents.sql import LATEST_SUPPORT_TICKETS, support_efficiency_sql
from loadstone.plans.sensors.sql import INDOOR_READINGS, READINGS_WITH_LOCATION
from loadstone.plans.sql_fragments import (
    FIRST_SESSIONS,
    FIRST_TICKETS,
    parse_iso_timestamp,
)

_DATED_EVENTS = f"""(
    SELECT *, {parse_iso_timestamp('"timestamp"')} AS time FROM event_docs WHERE time IS NOT NULL)"""

ROOM_TEMPERATURE_WINDOWS = f"""
SELECT room_id, place, time_bucket(INTERVAL 6 HOUR, time) - to_hours(back) AS window_start,
    count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM ({READINGS_WITH_LOCATION})) GROUP BY 1, 2, 3
"""

READING_ALERTS = f"""
WITH ranges AS (
    SELECT room_id, quantile_cont(temp, 0.05) AS p5, quantile_cont(temp, 0.95) AS p95
    FROM stored_readings GROUP BY 1)
SELECT id, room_id, noted_date, temp,
    CASE WHEN p5 IS NULL THEN 'no_history' WHEN temp < round(p5, 9) THEN 'low'
        WHEN temp > round(p95, 9) THEN 'high' END AS alert,
    p5, p95
FROM ({INDOOR_READINGS}) LEFT JOIN ranges USING (room_id)
WHERE temp IS NOT NULL AND alert IS NOT NULL
"""

SUPPORT_BOARD = support_efficiency_sql(LATEST_SUPPORT_TICKETS)

HOURLY_EVENTS = f"""
WITH checked AS (
    SELECT *, time < max(time) OVER (ORDER BY doc_seq) - INTERVAL 72 HOUR AS is_late
    FROM {_DATED_EVENTS})
SELECT date_trunc('hour', time) AS hour_start, event_type,
    count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late
FROM checked GROUP BY 1, 2
"""

ERROR_BURSTS = f"""
WITH errors AS (
    SELECT details.page, details.code, time,
        time - lag(time) OVER (PARTITION BY details.page ORDER BY time) > INTERVAL 10 MINUTE
            AS opens
    FROM {_DATED_EVENTS} WHERE event_type = 'error' AND details.page IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY page ORDER BY time) AS burst FROM errors)
SELECT page, min(time) AS first_error, max(time) AS last_error, count(*) AS errors,
    count(*) FILTER (code >= 500) AS server_errors
FROM numbered GROUP BY page, burst
"""

TICKET_CONTEXT = f"""
SELECT ticket_id, tickets.user_id, created_at, count(session_id) AS recent_sessions,
    count(*) FILTER (list_contains(pages_visited, '/checkout')) AS checkout_sessions,
    max(start_time) AS latest_start
FROM {FIRST_TICKETS} AS tickets LEFT JOIN {FIRST_SESSIONS} AS sessions
    ON sessions.user_id = tickets.user_id
    AND start_time BETWEEN created_at - INTERVAL 60 MINUTE AND created_at
GROUP BY 1, 2, 3
"""
