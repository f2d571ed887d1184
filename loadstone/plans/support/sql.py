"""DuckDB reference SQL for the support and moderation queries."""

from loadstone.plans.sql_fragments import (
    FIRST_REVIEWS,
    FIRST_SESSIONS,
    FIRST_TICKETS,
    LATEST_TICKETS,
    decimal_mean,
    parse_iso_timestamp,
    week_start,
    seconds_between,
)

TICKET_STATUS_HISTORY = f"""
WITH versions AS (
    SELECT ticket_id, doc_seq, status, {parse_iso_timestamp("updated_at")} AS valid_from FROM ticket_docs
    WHERE ticket_id IS NOT NULL AND valid_from IS NOT NULL),
changes AS (
    FROM versions WINDOW by_update AS (PARTITION BY ticket_id ORDER BY valid_from, doc_seq)
    QUALIFY row_number() OVER by_update = 1 OR status IS DISTINCT FROM lag(status) OVER by_update)
SELECT ticket_id, (row_number() OVER by_start)::INT AS version, status, valid_from,
    lead(valid_from) OVER by_start AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW by_start AS (PARTITION BY ticket_id ORDER BY valid_from, doc_seq)
"""

TICKET_MESSAGES = f"""
WITH entries AS (
    SELECT ticket_id, created_at, unnest(messages) AS entry,
        unnest(range(1, len(messages) + 1))::INT AS message_no
    FROM {LATEST_TICKETS})
SELECT ticket_id, message_no, entry.sender, entry.message,
    {parse_iso_timestamp("entry.timestamp")} AS sent_at,
    {seconds_between("lag(sent_at, 1, created_at) OVER thread", "sent_at")} AS wait_seconds
FROM entries WINDOW thread AS (PARTITION BY ticket_id ORDER BY message_no)
"""

SUPPORT_RESPONSE_TIMES = f"""
WITH waits AS (
    SELECT created_at, issue_type, {seconds_between("created_at", "min(sent_at)")} / 60 AS wait
    FROM {LATEST_TICKETS} AS tickets LEFT JOIN ({TICKET_MESSAGES}) AS sent
        ON sent.ticket_id = tickets.ticket_id AND sender = 'support' AND sent_at >= created_at
    WHERE created_at IS NOT NULL GROUP BY tickets.ticket_id, created_at, issue_type)
SELECT {week_start("created_at")} AS week_start, issue_type, count(*) AS tickets,
    count(wait) AS answered, count(*) FILTER (wait <= 60) AS within_hour,
    quantile_cont(wait, 0.5) AS median_minutes, quantile_cont(wait, 0.95) AS p95_minutes
FROM waits GROUP BY 1, 2
"""

SUPPORT_BACKLOG = f"""
WITH tickets AS (
    SELECT issue_type, created_at::DATE AS opens, CASE WHEN status IN ('resolved', 'closed')
        THEN if(updated_at > created_at, updated_at, created_at)::DATE END AS finishes
    FROM {LATEST_TICKETS} WHERE created_at IS NOT NULL),
dates AS (SELECT DISTINCT issue_type, unnest([opens, finishes]) AS date FROM tickets)
SELECT dates.*, count(*) FILTER (opens = date) AS opened,
    count(*) FILTER (finishes = date) AS finished,
    count(*) FILTER (finishes IS NULL OR finishes > date) AS backlog
FROM dates JOIN tickets
    ON tickets.issue_type IS NOT DISTINCT FROM dates.issue_type AND opens <= date
GROUP BY ALL
"""

SESSION_BEFORE_TICKET = f"""
SELECT ticket_id, tickets.user_id, created_at, session_id, device,
    [page FOR page IN pages_visited IF page IS NOT NULL][-1] AS last_page,
    {seconds_between("start_time", "created_at")} / 60 AS minutes_before
FROM {FIRST_TICKETS} AS tickets LEFT JOIN {FIRST_SESSIONS} AS sessions
    ON sessions.user_id = tickets.user_id AND start_time <= created_at
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY start_time DESC, session_id) = 1
"""

MODERATION_OUTCOMES = f"""
WITH flagged AS (
    SELECT *, unnest(if(list_count(flags) > 0, list_distinct(flags), [NULL])) AS flag
    FROM {FIRST_REVIEWS})
SELECT flag, count(*) AS reviews, count(*) FILTER (moderation_status = 'pending') AS pending,
    count(*) FILTER (moderation_status = 'approved') AS approved,
    count(*) FILTER (moderation_status = 'rejected') AS rejected,
    rejected / nullif(approved + rejected, 0) AS rejection_rate,
    {decimal_mean("CASE WHEN rating BETWEEN 1 AND 5 THEN rating END")} AS avg_rating,
    min(submitted_at) FILTER (moderation_status = 'pending') AS oldest_pending
FROM flagged GROUP BY 1
"""
