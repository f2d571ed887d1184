"""DuckDB reference SQL for the shop queries that produce exact results."""

from loadstone.plans.documents.sql import EVENT_LOGS
from loadstone.plans.sql_fragments import (
    FIRST_RECOMMENDATIONS,
    FIRST_REVIEWS,
    FIRST_SESSIONS,
    FIRST_TICKETS,
    to_money,
    decimal_mean,
    parse_iso_timestamp,
    week_start,
    normalize_text,
)

_VIEWS_CTE = f"""views AS (
    SELECT *, path[place] AS page, path[place + 1] AS next_page FROM (
        SELECT session_id, user_id, start_time,
            [page FOR page IN pages_visited IF page IS NOT NULL] AS path,
            unnest(range(1, list_count(pages_visited) + 1)) AS place
        FROM {FIRST_SESSIONS}))"""

_PRODUCT_ID = r"""CASE WHEN regexp_full_match(page, '/products/\d+')
    THEN 'prod_' || repeat('0', 3 - length(page[11:])) || page[11:] END"""

_PRODUCT_PAIRS_CTE = f"""{_VIEWS_CTE},
held AS (SELECT DISTINCT session_id, page FROM views WHERE starts_with(page, '/products/')),
sized AS (SELECT *, count(*) OVER (PARTITION BY page) AS sessions FROM held),
pairs AS (
    SELECT a.page, b.page AS other_page, count(*) AS together,
        min(a.sessions + b.sessions) - count(*) AS either
    FROM sized AS a JOIN sized AS b ON a.session_id = b.session_id AND a.page <> b.page
    GROUP BY 1, 2)"""

_REVENUE = f"coalesce(sum({to_money('amount')}) FILTER (event_type = 'purchase'), 0)"
_VALID_RATING = "CASE WHEN rating BETWEEN 1 AND 5 THEN rating END"

PAGE_TRAFFIC = f"""
WITH {_VIEWS_CTE}
SELECT page, count(*) AS views, count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS visitors, count(*) FILTER (place = 1) AS entries,
    count(*) FILTER (place = len(path)) AS exits, count(*) FILTER (len(path) = 1) AS bounces
FROM views GROUP BY 1
"""

PAGE_TRANSITIONS = f"""
WITH {_VIEWS_CTE}
SELECT page AS from_page, next_page AS to_page, count(*) AS moves,
    count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM views WHERE next_page IS NOT NULL GROUP BY 1, 2
"""

USER_FAVOURITES = f"""
WITH entries AS (
    SELECT session_id, user_id, 'page' AS kind, unnest(pages_visited) AS item FROM {FIRST_SESSIONS}
    UNION ALL SELECT session_id, user_id, 'action', unnest(actions) FROM {FIRST_SESSIONS})
SELECT user_id, kind,
    (row_number() OVER (PARTITION BY user_id, kind ORDER BY count(*) DESC, item))::INT AS rank,
    item, count(*) AS occurrences, count(DISTINCT session_id) AS sessions
FROM entries WHERE user_id IS NOT NULL AND item IS NOT NULL
GROUP BY user_id, kind, item QUALIFY rank <= 3
"""

CHECKOUT_FUNNEL = f"""
WITH spelled AS (
    SELECT *, array_to_string([
        CASE WHEN starts_with(page, '/products/') THEN 'p' WHEN page = '/cart' THEN 'c'
            WHEN page = '/checkout' THEN 'k' WHEN page = '/order_confirm' THEN 'o' END
        FOR page IN pages_visited], '') AS stages
    FROM {FIRST_SESSIONS})
SELECT start_time::DATE AS date, device, count(*) AS sessions,
    count(*) FILTER (stages LIKE '%p%') AS viewed, count(*) FILTER (stages LIKE '%p%c%') AS carted,
    count(*) FILTER (stages LIKE '%p%c%k%') AS checked_out,
    count(*) FILTER (stages LIKE '%p%c%k%o%') AS confirmed,
    confirmed / nullif(viewed, 0) AS conversion
FROM spelled GROUP BY 1, 2
"""

ACTIVE_USERS = f"""
WITH active AS (
    SELECT user_id, start_time::DATE AS date, min(date) OVER (PARTITION BY user_id) AS first_date
    FROM {FIRST_SESSIONS} WHERE user_id IS NOT NULL AND start_time IS NOT NULL)
SELECT date, count(*) AS sessions, count(DISTINCT user_id) AS daily_users,
    count(DISTINCT user_id) FILTER (date = first_date) AS new_users,
    (SELECT count(DISTINCT user_id) FROM active AS recent
        WHERE recent.date BETWEEN active.date - 6 AND active.date) AS weekly_users
FROM active GROUP BY date
"""

WEEKLY_RETENTION = f"""
WITH active AS (
    SELECT user_id, {week_start("start_time")} AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM {FIRST_SESSIONS} WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY 1)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM active JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_later, cohort_users
"""

CONCURRENT_SESSIONS = f"""
WITH counted AS (FROM {FIRST_SESSIONS} WHERE end_time > start_time),
moments AS (
    SELECT start_time AS moment FROM counted UNION SELECT start_time::DATE::TIMESTAMP FROM counted),
loads AS (
    SELECT moment, count(*) AS open_sessions, count(*) FILTER (start_time = moment) AS started
    FROM moments JOIN counted ON start_time <= moment AND moment < end_time GROUP BY 1)
SELECT moment::DATE AS date, sum(started)::BIGINT AS started, max(open_sessions) AS peak_sessions,
    first(moment ORDER BY open_sessions DESC, moment) AS peak_at
FROM loads GROUP BY 1
"""

VISITS = f"""
WITH reaching AS (
    SELECT *, max(end_time) OVER (PARTITION BY user_id ORDER BY start_time, doc_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM {FIRST_SESSIONS} WHERE user_id IS NOT NULL AND end_time >= start_time),
numbered AS (
    SELECT *, count(*) FILTER (start_time > reached + INTERVAL 30 MINUTE) OVER so_far AS visit,
        count(*) FILTER (start_time > reached) OVER so_far AS stretch
    FROM reaching WINDOW so_far AS (PARTITION BY user_id ORDER BY start_time, doc_seq)),
stretches AS (
    SELECT user_id, visit, epoch_us(max(end_time)) - epoch_us(min(start_time)) AS micros
    FROM numbered GROUP BY user_id, visit, stretch),
covered AS (SELECT user_id, visit, sum(micros) / 1e6 AS active_seconds FROM stretches GROUP BY ALL)
SELECT user_id, min(start_time) AS visit_start, max(end_time) AS visit_end, count(*) AS sessions,
    count(DISTINCT device) AS devices, active_seconds
FROM numbered JOIN covered USING (user_id, visit) GROUP BY user_id, visit, active_seconds
"""

CO_VIEWED_PRODUCTS = f"""
WITH {_PRODUCT_PAIRS_CTE}
SELECT page,
    (row_number() OVER (PARTITION BY page ORDER BY together DESC, other_page))::INT AS rank,
    other_page, together, together / either AS similarity
FROM pairs QUALIFY rank <= 10
"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_PRODUCT_PAIRS_CTE},
links AS (FROM pairs WHERE together >= 3 AND together * 100 >= either * 15),
reachable AS (
    SELECT DISTINCT page, page AS member FROM held
    UNION SELECT reachable.page, other_page FROM reachable JOIN links ON links.page = member)
SELECT page, min(member) AS group_page, count(*) AS group_size FROM reachable GROUP BY 1
"""

CLICK_DEPTH = f"""
WITH RECURSIVE {_VIEWS_CTE},
links AS (SELECT DISTINCT page, next_page FROM views WHERE next_page IS NOT NULL),
found(page, depth, parent) USING KEY (page) AS (
    SELECT DISTINCT page, 0, NULL::VARCHAR FROM views WHERE page = '/home'
    UNION ALL
    SELECT next_page, min(depth) + 1, min(page) FROM found JOIN links USING (page)
    WHERE next_page NOT IN (SELECT page FROM recurring.found) GROUP BY next_page)
SELECT * FROM (SELECT DISTINCT page FROM views) LEFT JOIN found USING (page)
"""

RECOMMENDATION_HIT_RATE = f"""
WITH {_VIEWS_CTE}
SELECT lists.user_id, coalesce(min(list_unique(recommended_products)), 0)::BIGINT AS recommended,
    count(DISTINCT later.session_id) AS later_sessions, count(DISTINCT {_PRODUCT_ID}) AS hits,
    hits / nullif(recommended, 0) AS hit_rate, min(views.start_time) AS first_hit_at
FROM {FIRST_RECOMMENDATIONS} AS lists
LEFT JOIN {FIRST_SESSIONS} AS later ON later.user_id = lists.user_id
    AND later.start_time > last_updated AND later.start_time <= last_updated + INTERVAL 14 DAY
LEFT JOIN views
    ON views.session_id = later.session_id AND list_contains(recommended_products, {_PRODUCT_ID})
GROUP BY 1
"""

DAILY_EVENTS = f"""
SELECT date, event_type, grouping(event_type) = 1 AS is_total, count(*) AS events,
    count(DISTINCT page) AS pages, {_REVENUE} AS revenue,
    count(*) FILTER (event_type = 'error' AND error_code >= 500) AS server_errors
FROM (SELECT *, "timestamp"::DATE AS date FROM ({EVENT_LOGS}))
GROUP BY GROUPING SETS ((date, event_type), (date))
"""

TOP_PRODUCTS_BY_WEEK = f"""
WITH sales AS (
    SELECT {week_start('"timestamp"')} AS week_start, product_id, count(*) AS purchases,
        {_REVENUE} AS revenue
    FROM ({EVENT_LOGS})
    WHERE event_type = 'purchase' AND "timestamp" IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, product_id))::INT AS rank,
    product_id, purchases, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY week_start), 0)::DOUBLE AS share
FROM sales QUALIFY rank <= 10
"""

TRIMMED_PURCHASE_AMOUNTS = f"""
SELECT event_id, product_id, amount, quantile_cont(amount, 0.05) OVER () AS p5,
    quantile_cont(amount, 0.95) OVER () AS p95
FROM ({EVENT_LOGS}) WHERE event_type = 'purchase' AND isfinite(amount)
QUALIFY amount BETWEEN p5 AND p95
"""

FREQUENT_SEARCHES = f"""
SELECT {normalize_text("query")} AS term, count(*) AS searches,
    (sum(count(*)) OVER ())::BIGINT AS total_searches
FROM ({EVENT_LOGS}) WHERE event_type = 'search' AND term <> ''
GROUP BY 1 QUALIFY searches * 200 >= total_searches
"""

ERROR_SPIKES = f"""
WITH hourly AS (
    SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS events,
        count(*) FILTER (event_type = 'error') AS errors,
        mode(error_code ORDER BY error_code) FILTER (event_type = 'error') AS top_code
    FROM ({EVENT_LOGS}) WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT hour_start, events, errors,
    coalesce(sum(errors) OVER (ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT
        AS previous_errors,
    errors >= 5 AND 8 * errors > previous_errors AS is_spike, top_code
FROM hourly
"""

EVENT_LATENESS = f"""
WITH dated AS (SELECT doc_seq, ({parse_iso_timestamp('"timestamp"')})::DATE AS date FROM event_docs),
late AS (
    SELECT (max(date) OVER (ORDER BY doc_seq) - date)::INT AS days_late
    FROM dated WHERE date IS NOT NULL)
SELECT days_late, count(*) AS documents,
    sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS covered_share,
    days_late > 3 AS missed
FROM late GROUP BY 1
"""

USER_OVERVIEW = f"""
WITH everything AS (
    SELECT user_id, session_id, start_time FROM {FIRST_SESSIONS}
    UNION ALL BY NAME SELECT user_id, ticket_id, status, issue_type FROM {FIRST_TICKETS}
    UNION ALL BY NAME SELECT user_id, review_id, rating FROM {FIRST_REVIEWS}
    UNION ALL BY NAME SELECT user_id, recommended_products FROM {FIRST_RECOMMENDATIONS})
SELECT user_id, count(session_id) AS sessions, max(start_time) AS last_session,
    count(ticket_id) AS tickets, count(*) FILTER (status = 'open') AS open_tickets,
    mode(issue_type ORDER BY issue_type) AS main_issue, count(review_id) AS reviews,
    {decimal_mean(_VALID_RATING)} AS avg_rating, max(len(recommended_products))::INT AS recommended_count
FROM everything WHERE user_id IS NOT NULL GROUP BY 1
"""

PRODUCT_OVERVIEW = f"""
WITH {_VIEWS_CTE}, everything AS (
    SELECT {_PRODUCT_ID} AS product_id, page FROM views
    UNION ALL BY NAME
    SELECT product_id, event_type, amount FROM ({EVENT_LOGS}) WHERE event_type = 'purchase'
    UNION ALL BY NAME
    SELECT product_id, rating FROM {FIRST_REVIEWS}
    WHERE moderation_status = 'approved' AND rating BETWEEN 1 AND 5
    UNION ALL BY NAME
    SELECT unnest(recommended_products) AS product_id, user_id FROM {FIRST_RECOMMENDATIONS})
SELECT product_id, count(page) AS views, count(event_type) AS purchases, {_REVENUE} AS revenue,
    count(rating) AS reviews, {decimal_mean("rating")} AS avg_rating,
    count(DISTINCT user_id) AS recommended_to
FROM everything WHERE product_id IS NOT NULL GROUP BY 1
"""
