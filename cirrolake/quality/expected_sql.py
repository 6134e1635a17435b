"""DuckDB reference SQL that the tests use to verify this package's query results."""

from cirrolake.sources.expected_sql import (
    VALID_KEY_ROWS,
    PARSED_DATE,
    FAILS_LANDING,
    INVERTED_TEMPERATURES,
    IS_DATA_FILE,
    LANDED_ROWS,
    METRICS,
    NUMBER_TYPES,
    VALID_RESPONSE_DAYS,
    PARSED_LINES,
    RAW_COLUMNS,
    UNKNOWN_LOCATION,
    LATEST_RECORDS,
    latest,
)

_METRIC_LIST = METRICS.split(", ")
_RAW_LIST = RAW_COLUMNS.split(", ")

_SHARED_CHECKS = {
    "date_not_null": "date IS NULL",
    "location_not_null": "location IS NULL",
    "temp_max_range": "temperature_2m_max NOT BETWEEN -90 AND 60",
    "temp_min_range": "temperature_2m_min NOT BETWEEN -90 AND 60",
}
_LANDING_CHECKS = _SHARED_CHECKS | {
    "load_id_not_null": "_dlt_load_id IS NULL",
    "location_known": f"CASE WHEN location IS NOT NULL THEN {UNKNOWN_LOCATION} END",
    "precipitation_range": "precipitation_sum < 0",
}
_SILVER_CHECKS = _SHARED_CHECKS | {
    "key_unique": "count(*) OVER (PARTITION BY date, location) > 1",
    "max_not_below_min": "temperature_2m_max < temperature_2m_min",
}


def _check_report_sql(relation: str, checks: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS check_name, count(fails) AS rows_checked,
                   count(*) FILTER (fails) AS rows_failed, rows_failed = 0 AS passed
            FROM (SELECT {failure_condition} AS fails FROM {relation})"""
        for name, failure_condition in checks.items()
    )


LANDING_CHECKS_SQL = f"""
SELECT *, bool_and(passed) OVER () AS suite_passed FROM ({_check_report_sql("weather_raw", _LANDING_CHECKS)})
"""

SILVER_CHECKS_SQL = f"""
WITH typed AS (
    SELECT * REPLACE ({PARSED_DATE} AS date) FROM weather_raw WHERE date IS NOT NULL AND location IS NOT NULL),
newest AS {latest("typed")}
SELECT 'typed' AS stage, * FROM ({_check_report_sql("typed", _SILVER_CHECKS)})
UNION ALL
SELECT 'latest', * FROM ({_check_report_sql("newest", _SILVER_CHECKS)})
"""

QUARANTINE_ROWS_SQL = f"""
SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN date IS NULL THEN 'date_null' END,
        CASE WHEN date IS NOT NULL AND {PARSED_DATE} IS NULL THEN 'date_invalid' END,
        CASE WHEN location IS NULL THEN 'location_null' END,
        CASE WHEN {UNKNOWN_LOCATION} THEN 'location_unknown' END,
        CASE WHEN _dlt_load_id IS NULL THEN 'load_id_null' END,
        CASE WHEN temperature_2m_max NOT BETWEEN -90 AND 60 THEN 'temp_max_range' END,
        CASE WHEN temperature_2m_min NOT BETWEEN -90 AND 60 THEN 'temp_min_range' END,
        CASE WHEN precipitation_sum < 0 THEN 'precipitation_range' END,
        CASE WHEN {INVERTED_TEMPERATURES} THEN 'max_below_min' END) AS reasons
    FROM weather_raw)
WHERE reasons <> ''
"""

QUARANTINE_REPAIR_SQL = f"""
SELECT *, NOT {FAILS_LANDING} AS released
FROM (
    SELECT * REPLACE (
        CASE WHEN {UNKNOWN_LOCATION}
             THEN translate(trim(location, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
             ELSE location END AS location,
        CASE WHEN temperature_2m_max BETWEEN -90 AND 60 THEN temperature_2m_max END AS temperature_2m_max,
        CASE WHEN temperature_2m_min BETWEEN -90 AND 60 THEN temperature_2m_min END AS temperature_2m_min,
        CASE WHEN precipitation_sum >= 0 THEN precipitation_sum END AS precipitation_sum),
        location AS original_location
    FROM weather_raw WHERE {FAILS_LANDING})
"""

LOAD_GATE_VERDICTS_SQL = f"""
SELECT _dlt_load_id AS load_id, count(*) AS row_count, count(*) FILTER (fails) AS failed_rows,
       failed_rows = 0 AS published, CASE WHEN published THEN row_count ELSE 0 END AS bronze_rows
FROM (SELECT *, {FAILS_LANDING} AS fails FROM weather_raw) GROUP BY 1
"""

SCHEMA_CONTRACT_REPORT_SQL = f"""
WITH members AS (
    SELECT *, json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM {LANDED_ROWS})),
typed AS (
    SELECT *, CASE WHEN kind IN {NUMBER_TYPES} THEN 'number'
                   WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type
    FROM members WHERE kind <> 'NULL'),
judged AS (
    SELECT *, CASE WHEN field_name IN {_METRIC_LIST} THEN 'number'
                   WHEN field_name IN {_RAW_LIST} THEN 'string'
                   ELSE first(json_type) OVER (
                       PARTITION BY field_name ORDER BY _dlt_load_id, file_path, line_no) END AS frozen
    FROM typed)
SELECT field_name, json_type, count(*) AS line_count, count(DISTINCT file_path) AS file_count,
       min(_dlt_load_id) AS first_load_id,
       CASE WHEN json_type <> frozen THEN 'type_changed'
            WHEN field_name IN {_RAW_LIST} THEN 'declared' ELSE 'added' END AS verdict
FROM judged GROUP BY field_name, json_type, frozen
"""

_MISTYPED = " OR ".join(
    f"nullif(json_type(doc, '{name}'), 'NULL') NOT IN {NUMBER_TYPES}"
    for name in _METRIC_LIST
)

LANDING_FILE_AUDIT_SQL = rf"""
SELECT file_path, {IS_DATA_FILE} AS is_read, count(*) AS line_count,
       count(*) FILTER (NOT regexp_matches(line_text, '\S')) AS blank_lines,
       count(doc) AS object_lines,
       line_count - blank_lines - object_lines AS broken_lines,
       count(*) FILTER ({_MISTYPED}) AS mistyped_lines,
       count(*) FILTER (NOT list_has_all({_RAW_LIST}, json_keys(doc))) AS extra_field_lines
FROM {PARSED_LINES} GROUP BY file_path
"""

DUPLICATE_KEYS_SQL = f"""
SELECT date, location, count(*) AS row_count, count(DISTINCT _dlt_load_id) AS load_count,
       count(DISTINCT [{METRICS}]) AS reading_count
FROM {VALID_KEY_ROWS} GROUP BY ALL HAVING count(*) > 1
"""

LOAD_AUDIT_SQL = f"""
WITH ids AS (SELECT load_id FROM load_runs UNION SELECT _dlt_load_id FROM weather_raw)
SELECT load_id, coalesce(any_value(status), 'unlogged') AS status, count(_dlt_id) AS row_count,
       count(DISTINCT location) AS location_count, min({PARSED_DATE}) AS first_date, max({PARSED_DATE}) AS last_date,
       (SELECT count(*) FROM {LATEST_RECORDS} WHERE _dlt_load_id IS NOT DISTINCT FROM load_id) AS winning_rows
FROM ids
LEFT JOIN load_runs USING (load_id)
LEFT JOIN weather_raw ON _dlt_load_id IS NOT DISTINCT FROM load_id
GROUP BY load_id
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH arrivals AS (
    SELECT location, date, min(started_at) AS arrived_at, arrived_at::DATE - date AS lag
    FROM {VALID_KEY_ROWS} JOIN load_runs ON load_id = _dlt_load_id GROUP BY location, date),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM arrivals AS later
        WHERE later.location = own.location AND later.date > own.date
          AND later.arrived_at < own.arrived_at) AS behind
    FROM arrivals AS own)
SELECT location, count(*) AS day_count, count(*) FILTER (lag <= 1) AS on_time_days,
       count(*) FILTER (lag BETWEEN 2 AND 7) AS late_days, count(*) FILTER (lag > 7) AS very_late_days,
       max(lag)::INTEGER AS max_lag_days, count(*) FILTER (behind) AS behind_cursor_days
FROM judged GROUP BY location
"""

FETCH_RELIABILITY_SQL = """
WITH requests AS (
    SELECT fetched_at::DATE AS fetch_date,
           list(coalesce(http_status, 0) ORDER BY fetched_at, response_id) AS statuses,
           count(*) FILTER (http_status = 429) AS throttled, count(*) - count(http_status) AS timed_out
    FROM api_responses GROUP BY fetch_date, location, start_date, end_date)
SELECT fetch_date, sum(len(statuses))::BIGINT AS attempt_count, count(*) AS request_count,
       count(*) FILTER (statuses[1] = 200) AS first_try_requests,
       count(*) FILTER (statuses[1] <> 200 AND 200 IN statuses) AS recovered_requests,
       count(*) FILTER (200 NOT IN statuses) AS failed_requests,
       sum(throttled)::BIGINT AS throttled_attempts, sum(timed_out)::BIGINT AS timed_out_attempts
FROM requests GROUP BY fetch_date
"""

_CALENDAR = """(
    SELECT location, DATE '2024-01-01' + unnest(range(1096))::INTEGER AS date FROM locations)"""

MISSING_DAY_RANGES_SQL = f"""
WITH missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY location ORDER BY date))::INTEGER AS run
    FROM {_CALENDAR} ANTI JOIN weather_daily USING (location, date))
SELECT location, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS day_count,
       CASE WHEN day_count = 1096 THEN 'all' WHEN start_date = DATE '2024-01-01' THEN 'leading'
            WHEN end_date = DATE '2026-12-31' THEN 'trailing' ELSE 'inner' END AS kind
FROM missing GROUP BY location, run
"""

MONTHLY_COMPLETENESS_SQL = f"""
SELECT location, strftime(date, '%Y-%m') AS year_month, count(*)::INTEGER AS days_expected,
       count(updated_at) AS days_present,
       count(*) FILTER (list_count([{METRICS}]) = 3) AS days_complete,
       count(updated_at) FILTER (list_count([{METRICS}]) = 0) AS days_empty,
       days_complete / days_expected AS completeness
FROM {_CALENDAR} LEFT JOIN weather_daily USING (location, date) GROUP BY 1, 2
"""

_NUMBER_PROFILE = "min({0}), max({0}), avg({0}), NULL, NULL, NULL"
_TEXT_PROFILE = """NULL, NULL, NULL, min(length({0}))::INTEGER, max(length({0}))::INTEGER,
    (SELECT {0} FROM weather_raw WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""
_PROFILES = [
    f"""SELECT '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}),
        {(_NUMBER_PROFILE if name in _METRIC_LIST else _TEXT_PROFILE).format(name)} FROM weather_raw"""
    for name in _RAW_LIST
]

RAW_COLUMN_PROFILE_SQL = f"""
SELECT * FROM ({" UNION ALL ".join(_PROFILES)}) AS profile (
    column_name, row_count, null_count, distinct_count, min_value, max_value, mean_value,
    min_length, max_length, top_value)
"""

DAILY_LOAD_HEALTH_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(started_at)::DATE, DATE '2027-01-01', INTERVAL 1 DAY))::DATE AS run_date
    FROM load_runs),
runs AS (
    SELECT *, status = 'loaded' AS loaded,
           (SELECT count(*) FROM weather_raw WHERE _dlt_load_id = load_id) AS row_count
    FROM load_runs)
SELECT run_date, count(load_id) AS run_count, count(*) FILTER (attempt > 1) AS retried_runs,
       count(*) FILTER (loaded) AS completed_runs,
       count(*) FILTER (loaded AND finished_at <= started_at + INTERVAL 20 MINUTES) AS timely_runs,
       coalesce(sum(row_count) FILTER (loaded), 0)::BIGINT AS loaded_rows,
       CASE 0 WHEN run_count THEN 'missed' WHEN completed_runs THEN 'failed' WHEN timely_runs THEN 'late'
              WHEN loaded_rows THEN 'empty' ELSE 'ok' END AS verdict
FROM days LEFT JOIN runs ON started_at::DATE = run_date GROUP BY run_date
"""


def _last_day_sql(relation: str) -> str:
    return f"(SELECT max(date) FROM {relation} WHERE location = place.location AND date < DATE '2027-01-01')"


LOCATION_FRESHNESS_SQL = f"""
SELECT * EXCLUDE (reached), (DATE '2026-12-31' - reached)::INTEGER AS days_behind,
       CASE WHEN days_behind = 0 THEN NULL WHEN last_bronze_date > reached THEN 'merge'
            WHEN last_offered_date > reached THEN 'ingestion' ELSE 'service' END AS held_up_at
FROM (SELECT *, coalesce(last_silver_date, DATE '2023-12-31') AS reached
      FROM (SELECT location, {_last_day_sql(VALID_RESPONSE_DAYS)} AS last_offered_date, {_last_day_sql(VALID_KEY_ROWS)} AS last_bronze_date,
                   {_last_day_sql("weather_daily")} AS last_silver_date
            FROM locations AS place))
"""
