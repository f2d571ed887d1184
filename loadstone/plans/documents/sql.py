"""DuckDB reference SQL that defines the expected results of the document queries."""

from loadstone.plans.sql_fragments import (
    FIRST_EVENTS,
    FIRST_RECOMMENDATIONS,
    FIRST_REVIEWS,
    FIRST_SESSIONS,
    FIRST_TICKETS,
    LATEST_TICKETS,
    decimal_mean,
    round_half_even,
    parse_iso_timestamp,
    seconds_between,
)

# Each entry is (collection name, primary key, target table, non-key fields).
_COLLECTIONS = [
    (
        "session_docs",
        "session_id",
        "user_sessions",
        ["user_id", "start_time", "end_time", "pages_visited", "device", "actions"],
    ),
    ("event_docs", "event_id", "event_logs", ["timestamp", "event_type", "details"]),
    (
        "ticket_docs",
        "ticket_id",
        "support_tickets",
        ["user_id", "status", "issue_type", "messages", "created_at", "updated_at"],
    ),
    (
        "recommendation_docs",
        "user_id",
        "user_recommendations",
        ["recommended_products", "last_updated"],
    ),
    (
        "review_docs",
        "review_id",
        "moderation_queue",
        "user_id product_id review_text rating moderation_status flags submitted_at".split(),
    ),
]


def array_join_sql(array_expr: str) -> str:
    """Return SQL that joins non-null elements with commas, yielding null only for a null array."""
    return f"if({array_expr} IS NULL, NULL, coalesce(array_to_string({array_expr}, ', '), ''))"


def support_efficiency_sql(tickets_sql: str) -> str:
    """Return SQL for the support mart, given a query with the ``support_tickets`` schema."""
    return f"""
    SELECT status, issue_type, count(*) AS ticket_count,
        {decimal_mean("resolution_time_hours")} AS avg_resolution_time_hours,
        min(resolution_time_hours)::DECIMAL(18,2) AS min_resolution_time_hours,
        max(resolution_time_hours)::DECIMAL(18,2) AS max_resolution_time_hours,
        count(*) FILTER (status = 'open') AS open_tickets_count
    FROM ({tickets_sql}) GROUP BY 1, 2"""


USER_SESSIONS = f"""
SELECT session_id, user_id, start_time, end_time,
    {round_half_even(seconds_between("start_time", "end_time") + " / 60")} AS session_duration_minutes,
    len(pages_visited)::INT AS pages_visited_count, {array_join_sql("pages_visited")} AS pages_visited_list,
    device, {array_join_sql("actions")} AS actions_list
FROM {FIRST_SESSIONS}
"""

EVENT_LOGS = f"""
SELECT event_id, "timestamp", event_type, details.page, details.element, details.product_id,
    if(isnan(details.amount), NULL, details.amount) AS amount, details.query,
    details.code AS error_code
FROM {FIRST_EVENTS}
"""

_TICKET_COLUMNS = f"""
    ticket_id, user_id, status, issue_type, len(messages)::INT AS message_count, created_at,
    updated_at,
    {round_half_even(seconds_between("created_at", "updated_at") + " / 3600")} AS resolution_time_hours
"""
SUPPORT_TICKETS = f"SELECT {_TICKET_COLUMNS} FROM {FIRST_TICKETS}"
LATEST_SUPPORT_TICKETS = f"SELECT {_TICKET_COLUMNS}, doc_seq FROM {LATEST_TICKETS}"

USER_RECOMMENDATIONS = f"""
SELECT user_id, len(recommended_products)::INT AS recommended_count,
    {array_join_sql("recommended_products")} AS recommended_products_list, last_updated
FROM {FIRST_RECOMMENDATIONS}
"""

APPENDED_REVIEWS = f"""
SELECT review_id, user_id, product_id, review_text, rating, moderation_status,
    coalesce({array_join_sql("flags")}, '') AS flags_list, submitted_at, doc_seq
FROM {FIRST_REVIEWS}
"""
MODERATION_QUEUE = f"SELECT * EXCLUDE (doc_seq) FROM ({APPENDED_REVIEWS})"

USER_ACTIVITY = f"""
SELECT user_id, count(*) AS total_sessions,
    sum(session_duration_minutes::DECIMAL(18,2))::DECIMAL(18,2) AS total_session_duration_min,
    {decimal_mean("session_duration_minutes")} AS avg_session_duration_min,
    sum(pages_visited_count)::BIGINT AS total_pages_visited, min(start_time) AS first_session,
    max(start_time) AS last_session, mode(device ORDER BY device) AS most_common_device
FROM ({USER_SESSIONS}) GROUP BY 1
"""

SUPPORT_EFFICIENCY = support_efficiency_sql(SUPPORT_TICKETS)

WAREHOUSE_ROW_COUNTS = " UNION ALL ".join(
    [
        *(
            f"SELECT '{table}' AS table_name, count(DISTINCT {key}) AS row_count FROM {name}"
            for name, key, table, _ in _COLLECTIONS
        ),
        f"SELECT 'dm_user_activity', count(*) FROM ({USER_ACTIVITY})",
        f"SELECT 'dm_support_efficiency', count(*) FROM ({SUPPORT_EFFICIENCY})",
    ]
)

RECONCILED_ROW_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS collection, '{table}' AS table_name, count(*) AS source_documents,
        count(*) - count({key}) AS null_keys,
        count({key}) - count(DISTINCT {key}) AS repeated_documents,
        count(DISTINCT {key}) AS target_rows, 0::BIGINT AS unexplained
    FROM {name}""" for name, key, table, _ in _COLLECTIONS)

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS collection, {key} AS doc_key,
        if({key} IS NULL, 'null', 'repeated') AS problem, count(*) AS documents,
        min(doc_seq) AS first_seq, max(doc_seq) AS last_seq
    FROM {name} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for name, key, _, _ in _COLLECTIONS
)


def _duplicate_conflicts_sql(name: str, key: str, fields: list[str]) -> str:
    diff_exprs = {
        field: f'kept."{field}" IS DISTINCT FROM later."{field}"'
        for field in sorted(fields)
    }
    changed_fields = ", ".join(
        f"if(bool_or({expr}), '{field}', NULL)" for field, expr in diff_exprs.items()
    )
    return f"""
    SELECT '{name}' AS collection, {key} AS doc_key, kept.doc_seq AS kept_seq,
        count(*) AS documents,
        count(*) FILTER ({" OR ".join(diff_exprs.values())}) AS differing_documents,
        concat_ws(', ', {changed_fields}) AS changed_fields
    FROM (FROM {name} QUALIFY doc_seq = min(doc_seq) OVER (PARTITION BY {key})) AS kept
    JOIN {name} AS later USING ({key})
    GROUP BY 1, 2, 3 HAVING differing_documents > 0"""


DUPLICATE_CONFLICTS = " UNION ALL ".join(
    _duplicate_conflicts_sql(name, key, fields) for name, key, _, fields in _COLLECTIONS
)


def _invalid_category_sql(field: str, allowed_values: str) -> str:
    return f"list_contains(split('{allowed_values}', ' '), {field}) IS NOT TRUE"


_RULES = [
    *((name, "missing_key", f"{key} IS NULL") for name, key, _, _ in _COLLECTIONS),
    (
        "session_docs",
        "bad_time",
        f"({parse_iso_timestamp('end_time')} - {parse_iso_timestamp('start_time')}) IS NULL",
    ),
    (
        "session_docs",
        "negative_duration",
        f"{parse_iso_timestamp('end_time')} < {parse_iso_timestamp('start_time')}",
    ),
    ("session_docs", "missing_list", "pages_visited IS NULL OR actions IS NULL"),
    (
        "session_docs",
        "unknown_value",
        _invalid_category_sql("device", "mobile desktop tablet"),
    ),
    ("event_docs", "bad_time", f"""{parse_iso_timestamp('"timestamp"')} IS NULL"""),
    (
        "event_docs",
        "unknown_value",
        _invalid_category_sql(
            "event_type", "click scroll purchase search page_view form_submit error"
        ),
    ),
    (
        "ticket_docs",
        "bad_time",
        f"({parse_iso_timestamp('updated_at')} - {parse_iso_timestamp('created_at')}) IS NULL",
    ),
    (
        "ticket_docs",
        "negative_duration",
        f"{parse_iso_timestamp('updated_at')} < {parse_iso_timestamp('created_at')}",
    ),
    ("ticket_docs", "missing_list", "messages IS NULL"),
    (
        "ticket_docs",
        "unknown_value",
        _invalid_category_sql("status", "open in_progress resolved closed"),
    ),
    (
        "ticket_docs",
        "unknown_value",
        _invalid_category_sql(
            "issue_type", "payment delivery product_defect account refund"
        ),
    ),
    (
        "recommendation_docs",
        "bad_time",
        f"{parse_iso_timestamp('last_updated')} IS NULL",
    ),
    ("recommendation_docs", "missing_list", "recommended_products IS NULL"),
    ("review_docs", "bad_time", f"{parse_iso_timestamp('submitted_at')} IS NULL"),
    ("review_docs", "bad_rating", "(rating BETWEEN 1 AND 5) IS NOT TRUE"),
    (
        "review_docs",
        "unknown_value",
        _invalid_category_sql("moderation_status", "pending approved rejected"),
    ),
]

RULE_VIOLATIONS = " UNION ".join(
    f"SELECT '{name}' AS collection, doc_seq, '{rule}' AS rule FROM {name} WHERE {violation_expr}"
    for name, rule, violation_expr in _RULES
)


def _array_counts_sql(*fields: str) -> tuple[str, ...]:
    templates = (
        "({} IS NULL)::INT",
        "((len({}) = 0) IS TRUE)::INT",
        "coalesce(list_count({}), 0)",
    )
    return tuple(" + ".join(map(template.format, fields)) for template in templates)


# Per-collection expressions that count a document's null fields, empty lists and leaf values.
_STRUCTURE_COUNT_EXPRS = {
    "session_docs": _array_counts_sql("pages_visited", "actions"),
    "event_docs": (
        "(details IS NULL)::INT",
        "0",
        "list_count([details.page, details.element, details.product_id, details.query])"
        " + list_count([details.amount, details.code])",
    ),
    "ticket_docs": (
        *_array_counts_sql("messages")[:2],
        "list_sum([list_count([m.sender, m.message, m.timestamp]) FOR m IN messages])",
    ),
    "recommendation_docs": _array_counts_sql("recommended_products"),
    "review_docs": _array_counts_sql("flags"),
}

COLLECTION_STRUCTURE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS collection, count(*) AS documents,
        coalesce(sum({null_count}), 0)::BIGINT AS null_fields,
        coalesce(sum({empty_count}), 0)::BIGINT AS empty_lists,
        coalesce(sum({leaf_count}), 0)::BIGINT AS leaf_values
    FROM {name}"""
    for name, (null_count, empty_count, leaf_count) in _STRUCTURE_COUNT_EXPRS.items()
)
