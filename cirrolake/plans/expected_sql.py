"""Reference DuckDB SQL that the tests use to compute expected results for this package's queries."""

from cirrolake.sources.expected_sql import (
    TEMPERATURE_OUT_OF_RANGE,
    VALID_KEY_ROWS,
    FAILS_LANDING,
    FAILS_SILVER,
    INVERTED_TEMPERATURES,
    LANDED_ROWS,
    METRICS,
    NEGATIVE_PRECIPITATION,
    NUMBER_TYPES,
    VALID_RESPONSE_DAYS,
    RAW_COLUMNS,
    RESPONSE_DAYS,
    LATEST_RECORDS,
    valid_key_rows_sql,
    latest,
    monthly_summary_sql,
)

_NOW = "TIMESTAMP '2027-01-01 12:00:00'"
_AS_SILVER = f"date, location, {METRICS}, _dlt_load_id AS ingestion_load_id, {_NOW} AS updated_at"
_LAST_DAYS = (
    "(SELECT location, max(date) AS last_date FROM weather_daily GROUP BY location)"
)
_LATEST_CANDIDATE = """row_number() OVER (
    PARTITION BY location, date ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1"""


def _any_differs_sql(left: str, right: str, columns: str = METRICS) -> str:
    conditions = [
        f"{left}.{name} IS DISTINCT FROM {right}.{name}" for name in columns.split(", ")
    ]
    return f"({' OR '.join(conditions)})"


_NEW_DAYS = f"""(
    SELECT date, location, {METRICS}
    FROM {VALID_RESPONSE_DAYS} JOIN locations USING (location) LEFT JOIN {_LAST_DAYS} USING (location)
    WHERE date > coalesce(last_date, DATE '2023-12-31') AND date < DATE '2027-01-01'
    QUALIFY {_LATEST_CANDIDATE})"""

_VALID_CANDIDATES = f"""(
    SELECT * FROM {VALID_RESPONSE_DAYS} JOIN {_LAST_DAYS} USING (location)
    WHERE NOT {FAILS_SILVER} AND NOT {NEGATIVE_PRECIPITATION}
    QUALIFY {_LATEST_CANDIDATE})"""

_BRONZE = f"(SELECT * FROM {LANDED_ROWS} WHERE NOT {FAILS_LANDING})"

FLATTEN_RESPONSES_SQL = f"SELECT * EXCLUDE (fetched_at) FROM {RESPONSE_DAYS}"

FETCH_WINDOWS_SQL = f"""
WITH cursors AS (
    SELECT *, greatest(DATE '2023-12-31', (
        SELECT max(date) FROM {VALID_KEY_ROWS} AS landed JOIN load_runs ON load_id = _dlt_load_id
        WHERE status = 'loaded' AND landed.location = locations.location)) AS cursor_date
    FROM locations)
SELECT *,
       CASE WHEN cursor_date < DATE '2026-12-31' THEN cursor_date + 1 END AS start_date,
       CASE WHEN cursor_date < DATE '2026-12-31' THEN DATE '2026-12-31' END AS end_date,
       greatest(DATE '2026-12-31' - cursor_date, 0)::INTEGER AS days_to_fetch,
       cursor_date >= DATE '2026-12-31' AS up_to_date
FROM cursors
"""

INGEST_TO_LANDING_SQL = f"""
SELECT * REPLACE (date::VARCHAR AS date), '1798804800.0' AS _dlt_load_id,
       md5('1798804800.0|' || date || '|' || location) AS _dlt_id
FROM {_NEW_DAYS}
"""

BRONZE_LOAD_SQL = f"""
SELECT {RAW_COLUMNS}, {_NOW} AS _bronze_ingested_at, file_path AS _bronze_source_file FROM {_BRONZE}
"""

SILVER_MERGE_SQL = f"""
WITH batch AS (SELECT {_AS_SILVER} FROM {LATEST_RECORDS} WHERE NOT {FAILS_SILVER})
SELECT * FROM batch
UNION ALL
SELECT * FROM weather_daily ANTI JOIN batch USING (date, location)
"""

GOLD_MONTHLY_SUMMARY_SQL = f"SELECT * FROM {monthly_summary_sql('weather_daily')}"

GOLD_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY year_month DESC, location))::INTEGER AS position, *
FROM {monthly_summary_sql("weather_daily")}
ORDER BY position LIMIT 5
"""

MEDALLION_RUN_SQL = f"""
WITH silver AS (SELECT * FROM {latest(valid_key_rows_sql(_BRONZE))} WHERE NOT {INVERTED_TEMPERATURES})
SELECT * FROM {monthly_summary_sql("silver")}
"""

DAILY_RUN_REPORT_SQL = f"""
WITH landed AS {_NEW_DAYS},
bronze AS (SELECT * FROM landed WHERE NOT {TEMPERATURE_OUT_OF_RANGE} AND NOT {NEGATIVE_PRECIPITATION}),
silver AS (
    SELECT date, location FROM weather_daily
    UNION SELECT date, location FROM bronze WHERE NOT {INVERTED_TEMPERATURES})
SELECT location,
       (SELECT count(*) FROM landed WHERE location = place.location) AS landed_rows,
       (SELECT count(*) FROM bronze WHERE location = place.location) AS bronze_rows,
       (SELECT count(*) FROM silver WHERE location = place.location) AS silver_rows,
       (SELECT count(DISTINCT last_day(date)) FROM silver WHERE location = place.location) AS gold_rows,
       (SELECT count(*) FROM bronze WHERE location = place.location) AS sql_silver_rows,
       (SELECT count(DISTINCT last_day(date)) FROM bronze WHERE location = place.location) AS sql_gold_rows
FROM locations AS place
"""

SQL_PATH_SILVER_SQL = f"SELECT {_AS_SILVER} FROM {LATEST_RECORDS}"

SQL_PATH_GOLD_SQL = f"SELECT * FROM {monthly_summary_sql(LATEST_RECORDS)}"

SQL_PATH_TESTS_SQL = f"""
WITH silver AS {LATEST_RECORDS}, gold AS {monthly_summary_sql("silver")},
tests (test_name, table_rows, failures) AS (
    SELECT 'silver_date_not_null', count(*), count(*) - count(date) FROM silver
    UNION ALL SELECT 'silver_location_not_null', count(*), count(*) - count(location) FROM silver
    UNION ALL SELECT 'silver_temp_max_not_null', count(*), count(*) - count(temperature_2m_max) FROM silver
    UNION ALL SELECT 'silver_temp_min_not_null', count(*), count(*) - count(temperature_2m_min) FROM silver
    UNION ALL SELECT 'silver_key_unique', count(*), count(*) - count(DISTINCT (date, location)) FROM silver
    UNION ALL SELECT 'silver_location_accepted', count(*),
        count(DISTINCT location) FILTER (latitude IS NULL) FROM silver LEFT JOIN locations USING (location)
    UNION ALL SELECT 'gold_year_month_not_null', count(*), count(*) - count(year_month) FROM gold
    UNION ALL SELECT 'gold_location_not_null', count(*), count(*) - count(location) FROM gold
    UNION ALL SELECT 'gold_days_observed_not_null', count(*), count(*) - count(days_observed) FROM gold)
SELECT *, failures = 0 AS passed FROM tests
"""

_GOLD_MEASURES = (
    "avg_temp_max_c, avg_temp_min_c, max_temp_max_c, min_temp_min_c, total_precipitation_mm, "
    "avg_precipitation_mm, days_with_precipitation, days_observed"
)

PATH_PARITY_SQL = f"""
WITH main_silver AS ({SILVER_MERGE_SQL}), sql_silver AS ({SQL_PATH_SILVER_SQL}),
pairs (layer, location, in_main, in_sql, differ) AS (
    SELECT 'silver', location, m.date IS NOT NULL, s.date IS NOT NULL,
           {_any_differs_sql("m", "s", f"{METRICS}, ingestion_load_id")}
    FROM main_silver AS m FULL JOIN sql_silver AS s USING (date, location)
    UNION ALL
    SELECT 'gold', location, m.year_month IS NOT NULL, s.year_month IS NOT NULL,
           {_any_differs_sql("m", "s", _GOLD_MEASURES)}
    FROM {monthly_summary_sql("main_silver")} AS m FULL JOIN {monthly_summary_sql("sql_silver")} AS s USING (year_month, location))
SELECT layer, location,
       count(*) FILTER (in_main AND in_sql AND NOT differ) AS "matched",
       count(*) FILTER (in_main AND in_sql AND differ) AS different,
       count(*) FILTER (NOT in_sql) AS only_main,
       count(*) FILTER (NOT in_main) AS only_sql
FROM pairs GROUP BY ALL
"""

_TYPE_MATCH_CONDITIONS = [
    f"coalesce(nullif(json_type(doc, '{name}'), 'NULL') IN {types}, true)"
    for names, types in (
        (f"{METRICS}, wind_speed_10m_max", NUMBER_TYPES),
        ("date, location, _dlt_load_id, _dlt_id, station_note", "('VARCHAR')"),
    )
    for name in names.split(", ")
]

APPEND_WITH_NEW_COLUMNS_SQL = f"""
SELECT {RAW_COLUMNS}, try_cast(doc ->> 'wind_speed_10m_max' AS DOUBLE) AS wind_speed_10m_max,
       doc ->> 'station_note' AS station_note
FROM {LANDED_ROWS}
WHERE doc IS NOT NULL AND {" AND ".join(_TYPE_MATCH_CONDITIONS)}
"""

SILVER_CHANGE_FEED_SQL = f"""
SELECT date, location, CASE WHEN held.updated_at IS NULL THEN 'insert' ELSE 'update' END AS change,
       batch.temperature_2m_max, batch.temperature_2m_min, batch.precipitation_sum,
       batch._dlt_load_id AS ingestion_load_id,
       held.temperature_2m_max AS old_temperature_2m_max,
       held.temperature_2m_min AS old_temperature_2m_min,
       held.precipitation_sum AS old_precipitation_sum,
       held.ingestion_load_id AS old_ingestion_load_id
FROM (SELECT * FROM {LATEST_RECORDS} WHERE NOT {FAILS_SILVER}) AS batch
LEFT JOIN weather_daily AS held USING (date, location)
WHERE held.updated_at IS NULL OR {_any_differs_sql("batch", "held")}
"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH silver AS ({SILVER_MERGE_SQL}), changes AS ({SILVER_CHANGE_FEED_SQL})
SELECT *, EXISTS (
    SELECT 1 FROM changes
    WHERE location = gold.location AND strftime(date, '%Y-%m') = gold.year_month) AS refreshed
FROM {monthly_summary_sql("silver")} AS gold
"""

SILVER_AS_OF_SQL = f"""
WITH taken AS (
    SELECT * FROM {VALID_KEY_ROWS} JOIN load_runs ON load_id = _dlt_load_id
    WHERE status = 'loaded' AND finished_at IS NOT NULL),
known AS (SELECT * FROM taken WHERE finished_at <= TIMESTAMP '2026-09-01')
SELECT date, location, past.temperature_2m_max, past.temperature_2m_min, past.precipitation_sum,
       past._dlt_load_id AS ingestion_load_id, {_any_differs_sql("past", "present")} AS revised_since
FROM {latest("known")} AS past JOIN {latest("taken")} AS present USING (date, location)
"""

READING_HISTORY_SQL = f"""
WITH per_load AS (
    SELECT *, [{METRICS}] AS reading FROM {VALID_KEY_ROWS} WHERE _dlt_load_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, location, _dlt_load_id ORDER BY _dlt_id DESC) = 1),
flagged AS (
    SELECT *, reading IS DISTINCT FROM
              lag(reading) OVER (PARTITION BY date, location ORDER BY _dlt_load_id) AS opens
    FROM per_load),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY date, location ORDER BY _dlt_load_id) AS version
    FROM flagged)
SELECT date, location, version::INTEGER AS version, {METRICS}, min(_dlt_load_id) AS from_load_id,
       lead(min(_dlt_load_id)) OVER (PARTITION BY date, location ORDER BY version) AS to_load_id,
       count(*) AS load_count
FROM numbered GROUP BY date, location, version, {METRICS}
"""

FAILED_LOAD_ROLLBACK_SQL = f"""
WITH failed AS (SELECT load_id AS _dlt_load_id FROM load_runs WHERE status = 'failed'),
sound AS (SELECT * FROM {VALID_KEY_ROWS} ANTI JOIN failed USING (_dlt_load_id)),
affected AS (
    SELECT date, location, _dlt_load_id AS failed_load_id FROM {LATEST_RECORDS} JOIN failed USING (_dlt_load_id))
SELECT date, location, CASE WHEN _dlt_id IS NULL THEN 'delete' ELSE 'restore' END AS action,
       failed_load_id, {METRICS}, _dlt_load_id AS ingestion_load_id
FROM affected LEFT JOIN {latest("sound")} USING (date, location)
"""

GAP_BACKFILL_SQL = f"""
SELECT date, location, {METRICS}, response_id
FROM {_VALID_CANDIDATES} ANTI JOIN weather_daily USING (date, location)
WHERE date >= DATE '2024-01-01' AND date < last_date
"""

LOOKBACK_CORRECTIONS_SQL = f"""
SELECT date, location, offer.temperature_2m_max, offer.temperature_2m_min, offer.precipitation_sum,
       response_id
FROM {_VALID_CANDIDATES} AS offer JOIN weather_daily AS held USING (date, location)
WHERE date > last_date - 30 AND fetched_at > updated_at AND {_any_differs_sql("offer", "held")}
"""

LATEST_READINGS_SQL = f"SELECT {_AS_SILVER} FROM {LATEST_RECORDS}"

_RESTATEMENT_SELECTS = [
    f"SELECT year_month, location, '{name}' AS measure, published.{name}::DOUBLE AS old_value, "
    f"revised.{name}::DOUBLE AS new_value FROM published JOIN revised USING (year_month, location)"
    for name in _GOLD_MEASURES.split(", ")
]

GOLD_RESTATEMENTS_SQL = f"""
WITH merged AS ({SILVER_MERGE_SQL}), published AS {monthly_summary_sql("weather_daily")}, revised AS {monthly_summary_sql("merged")}
SELECT * FROM ({" UNION ALL ".join(_RESTATEMENT_SELECTS)}) WHERE old_value IS DISTINCT FROM new_value
"""

_REVISION_SELECTS = [
    f"SELECT '{name}' AS metric, earlier.{name} AS old_value, later.{name} AS new_value, "
    "started_at::DATE - date AS age FROM versions AS earlier JOIN versions AS later USING (date, location) "
    "LEFT JOIN load_runs ON load_id = later.from_load_id WHERE later.version = earlier.version + 1"
    for name in METRICS.split(", ")
]

REVISION_PROFILE_SQL = f"""
WITH versions AS ({READING_HISTORY_SQL})
SELECT metric, age IS NOT NULL AS load_logged,
       CASE WHEN age <= 7 THEN 7 WHEN age <= 14 THEN 14 WHEN age <= 30 THEN 30
            WHEN age <= 90 THEN 90 WHEN age <= 365 THEN 365 END AS within_days,
       count(*) FILTER (old_value IS NULL) AS filled_values,
       count(*) FILTER (new_value IS NULL) AS cleared_values,
       count(new_value - old_value) AS changed_values,
       avg(abs(new_value - old_value)) AS mean_change, max(abs(new_value - old_value)) AS max_change
FROM ({" UNION ALL ".join(_REVISION_SELECTS)})
WHERE old_value IS DISTINCT FROM new_value GROUP BY 1, 2, 3
"""

GOLD_LINEAGE_SQL = f"""
WITH taken AS (
    SELECT *, count(DISTINCT file_path) OVER (PARTITION BY date, location) = 1 AS sole,
           row_number() OVER (
               PARTITION BY date, location
               ORDER BY _dlt_load_id DESC, _dlt_id DESC, temperature_2m_max DESC, temperature_2m_min DESC,
                        precipitation_sum DESC, file_path DESC) = 1 AS wins
    FROM {valid_key_rows_sql(_BRONZE)})
SELECT strftime(date, '%Y-%m') AS year_month, location, file_path AS source_file, count(*) AS line_count,
       count(*) FILTER (wins AND NOT {INVERTED_TEMPERATURES}) AS gold_days,
       count(*) FILTER (wins AND {INVERTED_TEMPERATURES}) AS rejected_days,
       count(*) FILTER (wins AND NOT {INVERTED_TEMPERATURES} AND sole) AS sole_days
FROM taken GROUP BY ALL
"""

REPAIR_RUN_SQL = f"""
WITH failed AS (SELECT load_id FROM load_runs WHERE status = 'failed'),
held AS (
    SELECT *, max(date) OVER (PARTITION BY location) AS last_date
    FROM weather_daily ANTI JOIN failed ON load_id = ingestion_load_id),
offer AS (SELECT * FROM {VALID_RESPONSE_DAYS} WHERE NOT {FAILS_SILVER} AND NOT {NEGATIVE_PRECIPITATION} QUALIFY {_LATEST_CANDIDATE}),
bronze AS (
    SELECT * FROM {VALID_KEY_ROWS} ANTI JOIN failed ON load_id = _dlt_load_id
    UNION ALL
    SELECT date, location, offer.temperature_2m_max, offer.temperature_2m_min, offer.precipitation_sum,
           '1798804800.0', md5('1798804800.0|' || date || '|' || location)
    FROM offer JOIN held USING (date, location)
    WHERE date > last_date - 30 AND fetched_at > updated_at AND {_any_differs_sql("offer", "held")}),
batch AS (
    SELECT date, location, {METRICS}, _dlt_load_id AS ingestion_load_id
    FROM {latest("bronze")} WHERE NOT {FAILS_SILVER})
SELECT * FROM batch
UNION ALL
SELECT date, location, {METRICS}, ingestion_load_id FROM held ANTI JOIN batch USING (date, location)
"""

INGEST_OUTAGE_RUNS_SQL = f"""
WITH attempts AS (
    SELECT *, fetched_at::DATE AS run_date,
           http_status = 200 AND if(json_valid(body), json_type(body), '') = 'OBJECT' AS sound,
           row_number() OVER (
               PARTITION BY fetched_at::DATE, location, start_date, end_date
               ORDER BY fetched_at, response_id) AS attempt
    FROM api_responses),
requests AS (
    SELECT run_date, location, arg_min(response_id, attempt) FILTER (sound AND attempt <= 3) AS response_id
    FROM attempts GROUP BY run_date, location, start_date, end_date),
visits AS (
    SELECT run_date, location, count(*) AS request_count, count(*) - count(response_id) AS failed_requests
    FROM requests GROUP BY ALL),
runs AS (SELECT run_date, max(failed_requests) = 0 AS run_passed FROM visits GROUP BY run_date),
days AS (
    SELECT DISTINCT run_date, location, date
    FROM requests JOIN visits USING (run_date, location) JOIN {VALID_RESPONSE_DAYS} USING (response_id, location)
    WHERE failed_requests = 0 AND date > DATE '2023-12-31' AND date < run_date),
landed AS (
    SELECT * FROM days WHERE NOT EXISTS (
        SELECT 1 FROM days AS past
        WHERE past.location = days.location AND past.run_date < days.run_date AND past.date >= days.date))
SELECT own.*,
       (SELECT count(*) FROM landed WHERE location = own.location AND run_date = own.run_date) AS landed_rows,
       (SELECT coalesce(max(date), DATE '2023-12-31') FROM landed
        WHERE location = own.location AND run_date <= own.run_date) AS cursor_date,
       run_passed,
       (SELECT min(run_date) FROM runs WHERE run_passed AND run_date >= own.run_date) AS released_on
FROM visits AS own JOIN runs USING (run_date)
"""
