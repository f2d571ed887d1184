"""DuckDB SQL fragments shared by the ``sql`` modules.

Those modules contain reference queries that favour simplicity over scalability, so they provide an
independent check on the Spark jobs.
"""

_WHITE_SPACE = r"[\pZ\t-\r\x{85}]"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def normalize_text(text: str) -> str:
    """Return SQL that strips and lowercases text.

    Capital dotted I (U+0130) is replaced first because DuckDB's ``lower`` would drop its dot.
    """
    return f"lower(replace({strip_whitespace(text)}, chr(304), 'i' || chr(775)))"


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp, or null if invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
    )
    return rf"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%' THEN
        try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - to_minutes(CASE {text}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
            * coalesce(try_cast({text}[-5:-4] AS INT) * 60 + try_cast({text}[-2:] AS INT), 0))
        END"""


def parse_day_first_timestamp(text: str) -> str:
    """Return SQL that parses a day-first string to a timestamp, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?-\d\d?-\d{{4}} \d\d?:\d\d?')
        AND {text} NOT LIKE '%-0000 %' THEN try_strptime({text}, '%d-%m-%Y %H:%M') END"""


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def round_half_even(value: str) -> str:
    """Return SQL that rounds a double to two decimal places, half to even, matching NumPy."""
    return f"(round_even(({value}) * 100, 0) / 100)"


def to_money(value: str) -> str:
    """Return SQL that casts a double to ``DECIMAL(38,2)`` via a string, or null if not finite."""
    return f"try_cast(({value})::VARCHAR AS DECIMAL(38,2))"


def decimal_mean(value: str) -> str:
    """Return SQL for the exact mean of scale-2 values, rounded half away from zero to scale 2."""
    total = f"sum(round(({value}) * 100)::HUGEINT)"
    count = f"nullif(count({value}), 0)"
    scaled_mean = f"sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count}))"
    return f"(({scaled_mean})::DECIMAL(20,0) * 0.01)::DECIMAL(18,2)"


def week_start(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the Monday of its week, as a date."""
    return f"date_trunc('week', {timestamp})::DATE"


def _deduplicate_by_key(
    table: str, key: str, *timestamp_cols: str, order: str = "doc_seq"
) -> str:
    parsed_cols = ", ".join(
        f"{parse_iso_timestamp(col)} AS {col}" for col in timestamp_cols
    )
    return f"""(
        SELECT * FROM (SELECT * REPLACE ({parsed_cols}) FROM {table} WHERE {key} IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"""


FIRST_SESSIONS = _deduplicate_by_key(
    "session_docs", "session_id", "start_time", "end_time"
)
FIRST_EVENTS = _deduplicate_by_key("event_docs", "event_id", '"timestamp"')
FIRST_TICKETS = _deduplicate_by_key(
    "ticket_docs", "ticket_id", "created_at", "updated_at"
)
FIRST_RECOMMENDATIONS = _deduplicate_by_key(
    "recommendation_docs", "user_id", "last_updated"
)
FIRST_REVIEWS = _deduplicate_by_key("review_docs", "review_id", "submitted_at")
LATEST_TICKETS = _deduplicate_by_key(
    "ticket_docs",
    "ticket_id",
    "created_at",
    "updated_at",
    order="updated_at DESC NULLS LAST, doc_seq DESC",
)
