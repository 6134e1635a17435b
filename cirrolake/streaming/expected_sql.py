"""DuckDB reference queries for the expected output of the streaming jobs, used by the tests."""

from cirrolake.sources.expected_sql import (
    TEMPERATURE_OUT_OF_RANGE,
    VALID_KEY_ROWS,
    FAILS_LANDING,
    FAILS_SILVER,
    LANDED_ROWS,
    METRICS,
    NEGATIVE_PRECIPITATION,
    NULL_KEY,
    VALID_RESPONSE_DAYS,
    RAW_COLUMNS,
    UNKNOWN_LOCATION,
    latest,
    monthly_summary_sql,
)

STREAM_BRONZE_APPEND_SQL = f"""
SELECT CASE WHEN {FAILS_LANDING} THEN 'quarantine' ELSE 'bronze' END AS sink, {RAW_COLUMNS},
       file_path AS _bronze_source_file
FROM {LANDED_ROWS}
"""

STREAM_DROP_REDELIVERED_SQL = "SELECT DISTINCT * FROM weather_raw"

STREAM_SILVER_UPSERT_SQL = f"""
WITH contenders AS (
    SELECT * FROM {VALID_KEY_ROWS} WHERE _dlt_load_id IS NOT NULL AND NOT {FAILS_SILVER}
    UNION ALL
    SELECT date, location, {METRICS}, ingestion_load_id, NULL FROM weather_daily)
SELECT date, location, {METRICS}, _dlt_load_id AS ingestion_load_id FROM {latest("contenders")}
"""

STREAM_GOLD_REFRESH_SQL = f"""
WITH accepted AS (SELECT * FROM {VALID_KEY_ROWS} WHERE NOT {FAILS_LANDING} AND NOT {FAILS_SILVER})
SELECT * FROM {monthly_summary_sql(latest("accepted"))}
"""

STREAM_CHECK_MONITOR_SQL = f"""
SELECT started_at::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER ({NULL_KEY}) AS null_key_rows,
       count(*) FILTER (unregistered) AS unknown_location_rows,
       count(*) FILTER ({TEMPERATURE_OUT_OF_RANGE} OR {NEGATIVE_PRECIPITATION}) AS out_of_range_rows,
       count(*) FILTER (fails) AS failed_rows, failed_rows > 0 AS alert
FROM (SELECT *, {UNKNOWN_LOCATION} AS unregistered, {FAILS_LANDING} AS fails FROM weather_raw)
LEFT JOIN load_runs ON load_id = _dlt_load_id
GROUP BY 1
"""

STREAM_INGEST_CURSORS_SQL = f"""
WITH received AS (
    SELECT DISTINCT location, date FROM {VALID_RESPONSE_DAYS} WHERE year(date) BETWEEN 2024 AND 2026),
steps AS (SELECT *, lead(date) OVER (PARTITION BY location ORDER BY date) AS next_date FROM received)
SELECT location, response_count, count(date) AS days_received, min(date) AS first_date,
       coalesce(max(date), DATE '2023-12-31') AS cursor_date,
       min(date + 1) FILTER (next_date > date + 1) AS first_hole_date
FROM (SELECT location, count(*) AS response_count FROM api_responses GROUP BY location)
LEFT JOIN steps USING (location)
GROUP BY location, response_count
"""

STREAM_FETCH_SESSIONS_SQL = """
WITH flagged AS (
    SELECT *, fetched_at > INTERVAL 10 MINUTES + lag(fetched_at) OVER (
        PARTITION BY location ORDER BY fetched_at, response_id) AS opens
    FROM api_responses),
numbered AS (
    SELECT *, http_status IS NOT DISTINCT FROM 200 AS ok, count(*) FILTER (opens) OVER (
        PARTITION BY location ORDER BY fetched_at, response_id) AS number
    FROM flagged)
SELECT location, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS call_count,
       count(*) FILTER (NOT ok) AS failed_calls, last(ok ORDER BY fetched_at, response_id) AS ended_ok
FROM numbered GROUP BY location, number
"""
