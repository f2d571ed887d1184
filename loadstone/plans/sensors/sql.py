"""DuckDB reference SQL that defines the expected results of the sensor queries."""

from loadstone.plans.sql_fragments import (
    parse_day_first_timestamp,
    round_half_even,
    normalize_text,
)

INDOOR_READINGS = (
    f"SELECT * FROM sensor_readings WHERE {normalize_text('out_in')} = 'in'"
)

INDOOR_BOUNDS = f"""
SELECT quantile_cont(temp, 0.05) AS p5, quantile_cont(temp, 0.95) AS p95 FROM ({INDOOR_READINGS})
"""

CLEAN_READINGS = f"""
SELECT *, noted_date::DATE AS date FROM (
    SELECT * REPLACE ({parse_day_first_timestamp("noted_date")} AS noted_date) FROM ({INDOOR_READINGS})
    WHERE temp BETWEEN (SELECT p5 FROM ({INDOOR_BOUNDS})) AND (SELECT p95 FROM ({INDOOR_BOUNDS})))
"""

READINGS_WITH_LOCATION = f"""
SELECT room_id, {normalize_text("out_in")} AS place, {parse_day_first_timestamp("noted_date")} AS time, temp
FROM sensor_readings
WHERE room_id IS NOT NULL AND temp IS NOT NULL AND time IS NOT NULL AND place IN ('in', 'out')
"""

_CLEANED_CTE = f"WITH cleaned AS ({CLEAN_READINGS})"
_CUTOFF = "(SELECT max(date) - 3 FROM cleaned)"

EXTREME_DAYS = f"""
{_CLEANED_CTE}, daily AS (
    SELECT date, {round_half_even("avg(temp)")} AS avg_temp
    FROM cleaned WHERE date IS NOT NULL GROUP BY 1)
SELECT 'hottest' AS kind, (row_number() OVER (ORDER BY avg_temp DESC, date))::INT AS rank, *
FROM daily QUALIFY rank <= 5
UNION ALL
SELECT 'coldest', (row_number() OVER (ORDER BY avg_temp, date))::INT AS rank, *
FROM daily QUALIFY rank <= 5
"""

SENSOR_RUN_METRICS = f"""
{_CLEANED_CTE}
SELECT (SELECT count(*) FROM sensor_readings) AS input_rows,
    (SELECT count(*) FROM ({INDOOR_READINGS})) AS indoor_rows,
    (SELECT p5 FROM ({INDOOR_BOUNDS})) AS p5, (SELECT p95 FROM ({INDOOR_BOUNDS})) AS p95,
    count(*) AS kept_rows, (SELECT count(*) FROM ({INDOOR_READINGS})) - count(*) AS removed_rows,
    count(*) - count(date) AS undated_rows, min(date) AS first_date, max(date) AS last_date
FROM cleaned
"""

READINGS_AFTER_TRAILING_LOAD = f"""
{_CLEANED_CTE}
SELECT * FROM stored_readings WHERE (date >= {_CUTOFF}) IS NOT TRUE
UNION ALL SELECT * FROM cleaned WHERE date >= {_CUTOFF}
"""

TRAILING_LOAD_RECORD = f"""
{_CLEANED_CTE}
SELECT (SELECT max(date) FROM cleaned) AS max_date, {_CUTOFF} AS cutoff,
    (SELECT count(*) FROM stored_readings) AS rows_before,
    (SELECT count(*) FROM stored_readings WHERE date >= {_CUTOFF}) AS rows_deleted,
    (SELECT count(*) FROM cleaned WHERE date >= {_CUTOFF}) AS rows_loaded,
    (SELECT count(*) FROM ({READINGS_AFTER_TRAILING_LOAD})) AS rows_after
"""

READINGS_AFTER_BACKFILL = f"""
{_CLEANED_CTE}
SELECT * FROM stored_readings WHERE (date BETWEEN '2024-02-12' AND '2024-02-18') IS NOT TRUE
UNION ALL SELECT * FROM cleaned WHERE date BETWEEN '2024-02-12' AND '2024-02-18'
"""

READINGS_AFTER_MERGE = f"""
{_CLEANED_CTE}
SELECT *, 'kept' AS outcome FROM stored_readings WHERE (id IN (SELECT id FROM cleaned)) IS NOT TRUE
UNION ALL
SELECT DISTINCT *, if(id IN (SELECT id FROM stored_readings), 'replaced', 'inserted')
FROM cleaned WHERE id IS NOT NULL
"""

TARGET_DRIFT = f"""
{_CLEANED_CTE}, tagged AS (
    SELECT date, 'source' AS tag FROM cleaned
    UNION ALL SELECT date, 'target' FROM stored_readings
    UNION ALL SELECT date, 'missing' FROM (FROM cleaned EXCEPT ALL FROM stored_readings)
    UNION ALL SELECT date, 'surplus' FROM (FROM stored_readings EXCEPT ALL FROM cleaned))
SELECT date, count(*) FILTER (tag = 'source') AS source_rows,
    count(*) FILTER (tag = 'target') AS target_rows,
    count(*) FILTER (tag = 'missing') AS missing_rows,
    count(*) FILTER (tag = 'surplus') AS surplus_rows, (date >= {_CUTOFF}) IS TRUE AS in_window
FROM tagged GROUP BY date
"""

ROOM_DAILY_TEMPERATURE = f"""
{_CLEANED_CTE}, daily AS (
    SELECT room_id, date, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp,
        {round_half_even("avg(temp)")} AS avg_temp
    FROM cleaned GROUP BY ALL)
SELECT daily.*, count(*) AS week_readings, avg(temp) AS week_avg_temp
FROM daily JOIN cleaned
    ON cleaned.room_id = daily.room_id AND cleaned.date BETWEEN daily.date - 6 AND daily.date
GROUP BY ALL
"""

ROOM_EXTREME_DAYS = f"""
WITH daily AS ({ROOM_DAILY_TEMPERATURE})
SELECT room_id, 'hottest' AS kind,
    (row_number() OVER (PARTITION BY room_id ORDER BY avg_temp DESC, date))::INT AS rank,
    date, avg_temp
FROM daily QUALIFY rank <= 5
UNION ALL
SELECT room_id, 'coldest',
    (row_number() OVER (PARTITION BY room_id ORDER BY avg_temp, date))::INT AS rank, date, avg_temp
FROM daily QUALIFY rank <= 5
"""

READINGS_TRIMMED_PER_ROOM = f"""
SELECT id, room_id, noted_date, temp,
    quantile_cont(temp, 0.05) OVER (PARTITION BY room_id) AS p5,
    quantile_cont(temp, 0.95) OVER (PARTITION BY room_id) AS p95
FROM ({INDOOR_READINGS}) QUALIFY temp BETWEEN round(p5, 9) AND round(p95, 9)
"""

INDOOR_OUTDOOR_GAP = f"""
SELECT room_id, time::DATE AS date, count(*) FILTER (place = 'in') AS indoor_readings,
    count(*) FILTER (place = 'out') AS outdoor_readings,
    median(temp) FILTER (place = 'in') AS indoor_median,
    median(temp) FILTER (place = 'out') AS outdoor_median, indoor_median - outdoor_median AS gap
FROM ({READINGS_WITH_LOCATION}) GROUP BY 1, 2
"""

ROOM_WEATHER_RESPONSE = f"""
SELECT room_id, count(*) AS days,
    CASE WHEN days >= 3 AND count(DISTINCT x) > 1 THEN covar_pop(y, x) / var_pop(x) END AS slope,
    avg(y) - slope * avg(x) AS intercept,
    CASE WHEN slope IS NOT NULL AND count(DISTINCT y) > 1 THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT *, indoor_median AS y, outdoor_median AS x FROM ({INDOOR_OUTDOOR_GAP}))
WHERE gap IS NOT NULL GROUP BY 1
"""

SENSOR_OUTAGES = f"""
WITH times AS (
    SELECT DISTINCT room_id, {parse_day_first_timestamp("noted_date")} AS silent_from FROM sensor_readings
    WHERE room_id IS NOT NULL AND silent_from IS NOT NULL)
SELECT *, lead(silent_from) OVER (PARTITION BY room_id ORDER BY silent_from) AS silent_until,
    date_diff('minute', silent_from, coalesce(silent_until, max(silent_from) OVER ())) AS minutes
FROM times QUALIFY minutes > 24 * 60
"""

HOURLY_READINGS = f"""
{_CLEANED_CTE}, observed AS (
    SELECT room_id, date_trunc('hour', noted_date) AS seen, count(*) AS n, avg(temp) AS mean_temp,
        max(seen) OVER (PARTITION BY room_id) AS last_seen
    FROM cleaned WHERE room_id IS NOT NULL AND noted_date IS NOT NULL GROUP BY 1, 2)
SELECT room_id, seen + to_hours(age) AS hour_start, if(age = 0, n, 0) AS readings, mean_temp,
    age::INT AS age_hours
FROM (SELECT *, unnest(range(7)) AS age FROM observed) WHERE hour_start <= last_seen
QUALIFY age = min(age) OVER (PARTITION BY room_id, hour_start)
"""

ROOM_NORMAL_RANGES = f"""
WITH RECURSIVE passes AS (
    SELECT room_id, temp::HUGEINT AS t, 0 AS pass, count(*) OVER (PARTITION BY room_id) AS readings
    FROM ({INDOOR_READINGS}) WHERE room_id IS NOT NULL AND temp IS NOT NULL
    UNION ALL
    SELECT room_id, t, pass + 1, readings FROM (
        SELECT *, count(*) OVER room AS n, sum(t) OVER room AS s, sum(t * t) OVER room AS q,
            (n * t - s) * (n * t - s) > 9 * (n * q - s * s) AS far
        FROM passes WINDOW room AS (PARTITION BY room_id))
    QUALIFY bool_or(far) OVER (PARTITION BY room_id) AND NOT far)
SELECT room_id, readings, count(*) AS kept, pass AS rounds, min(t)::INT AS min_temp,
    max(t)::INT AS max_temp, avg(t) AS mean_temp
FROM passes GROUP BY room_id, readings, pass QUALIFY pass = max(pass) OVER (PARTITION BY room_id)
"""
