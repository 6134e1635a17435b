"""DuckDB SQL fragments shared by the ``expected_sql`` modules of the other packages.

Those modules provide a reference implementation of each query, written for clarity rather than
scale. They are used only by tests to verify the Spark results; no job runs them.
"""

METRICS = "temperature_2m_max, temperature_2m_min, precipitation_sum"
RAW_COLUMNS = f"date, location, {METRICS}, _dlt_load_id, _dlt_id"

PARSED_DATE = r"""
CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d?-\d\d? *') AND NOT starts_with(trim(date), '0000')
     THEN try_cast(trim(date) AS DATE) END"""

TEMPERATURE_OUT_OF_RANGE = """
coalesce(temperature_2m_max NOT BETWEEN -90 AND 60 OR temperature_2m_min NOT BETWEEN -90 AND 60, false)"""
NEGATIVE_PRECIPITATION = "coalesce(precipitation_sum < 0, false)"
INVERTED_TEMPERATURES = "coalesce(temperature_2m_max < temperature_2m_min, false)"
NULL_KEY = "(date IS NULL OR location IS NULL OR _dlt_load_id IS NULL)"
UNKNOWN_LOCATION = (
    "(location IS NOT NULL AND location NOT IN (SELECT location FROM locations))"
)
FAILS_LANDING = f"({NULL_KEY} OR {UNKNOWN_LOCATION} OR {TEMPERATURE_OUT_OF_RANGE} OR {NEGATIVE_PRECIPITATION})"
FAILS_SILVER = f"({TEMPERATURE_OUT_OF_RANGE} OR {INVERTED_TEMPERATURES})"

IS_DATA_FILE = r"regexp_full_match(file_path, 'daily_weather_[^/]*/[^/]*\.jsonl\.gz')"
NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"


def valid_key_rows_sql(raw_relation: str) -> str:
    """Build a subquery that selects raw rows with a non-null location and a valid date."""
    return f"""(
    SELECT * FROM (SELECT * REPLACE ({PARSED_DATE} AS date) FROM {raw_relation})
    WHERE date IS NOT NULL AND location IS NOT NULL)"""


def latest(typed_relation: str) -> str:
    """Build a subquery that deduplicates by location and date, keeping the row from the latest load."""
    return f"""(
    SELECT * FROM {typed_relation}
    QUALIFY row_number() OVER (
        PARTITION BY date, location
        ORDER BY _dlt_load_id DESC, _dlt_id DESC,
                 temperature_2m_max DESC, temperature_2m_min DESC, precipitation_sum DESC) = 1)"""


def _json_number_sql(json_expr: str, alias: str) -> str:
    return f"CASE WHEN json_type({json_expr}) IN {NUMBER_TYPES} THEN ({json_expr})::DOUBLE END AS {alias}"


def exact_ratio_sql(column: str, divisor: str) -> str:
    """Build SQL dividing a column's decimal sum by ``divisor``, rounded half away from zero to two places."""
    scaled_sum = f"sum(({column}::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT)"
    scaled_divisor = f"({divisor}::HUGEINT * 10000000000)"
    return f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {scaled_divisor}) // (2 * {scaled_divisor})))::DOUBLE / 100"


def exact_mean_sql(column: str) -> str:
    """Build SQL for a column's decimal mean, rounded as in :func:`exact_ratio_sql`."""
    return exact_ratio_sql(column, f"nullif(count({column}), 0)")


def monthly_summary_sql(daily_relation: str) -> str:
    """Build a subquery that aggregates daily rows into the Gold monthly summary."""
    return f"""(
    SELECT strftime(date, '%Y-%m') AS year_month, location,
           {exact_mean_sql("temperature_2m_max")} AS avg_temp_max_c,
           {exact_mean_sql("temperature_2m_min")} AS avg_temp_min_c,
           round(max(temperature_2m_max)::VARCHAR::DECIMAL(24, 12), 2)::DOUBLE AS max_temp_max_c,
           round(min(temperature_2m_min)::VARCHAR::DECIMAL(24, 12), 2)::DOUBLE AS min_temp_min_c,
           {exact_ratio_sql("precipitation_sum", "1")} AS total_precipitation_mm,
           {exact_mean_sql("precipitation_sum")} AS avg_precipitation_mm,
           count(*) FILTER (precipitation_sum > 0) AS days_with_precipitation,
           count(*) AS days_observed
    FROM {daily_relation} GROUP BY 1, 2)"""


VALID_KEY_ROWS = valid_key_rows_sql("weather_raw")
LATEST_RECORDS = latest(VALID_KEY_ROWS)

PARSED_LINES = """(
    SELECT * REPLACE (CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS doc)
    FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM landing_lines))"""

LANDED_ROWS = rf"""(
    SELECT doc ->> 'date' AS date, doc ->> 'location' AS location,
           {", ".join(_json_number_sql(f"json_extract(doc, '{name}')", name) for name in METRICS.split(", "))},
           doc ->> '_dlt_load_id' AS _dlt_load_id, doc ->> '_dlt_id' AS _dlt_id,
           file_path, line_no, doc
    FROM {PARSED_LINES}
    WHERE {IS_DATA_FILE} AND regexp_matches(line_text, '\S'))"""

_UNNESTED_METRICS = [
    f"unnest(json_extract(doc, '$.daily.{name}[*]')) AS {name}"
    for name in METRICS.split(", ")
]

RESPONSE_DAYS = f"""(
    SELECT response_id, position::INTEGER AS position, date, location,
           {", ".join(_json_number_sql(name, name) for name in METRICS.split(", "))}, fetched_at
    FROM (SELECT response_id, location, fetched_at, unnest(range(len(days))) AS position,
                 unnest(days) AS date, {", ".join(_UNNESTED_METRICS)}
          FROM (SELECT *, json_extract_string(doc, '$.daily.time[*]') AS days
                FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
                      FROM api_responses WHERE http_status = 200)))
    WHERE position IS NOT NULL)"""

VALID_RESPONSE_DAYS = valid_key_rows_sql(
    rf"(SELECT * FROM {RESPONSE_DAYS} WHERE regexp_full_match(date, '\d+-\d\d-\d\d'))"
)
