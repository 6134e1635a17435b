-- The tests of the stored tables. Each counts its failures, so none can stop another.
WITH silver_locations AS (
    SELECT
        location,
        sum(row_count) AS row_count,
        sum(if(date IS NULL, row_count, 0)) AS null_dates,
        sum(null_highs) AS null_highs,
        sum(null_lows) AS null_lows,
        count_if(row_count > 1) AS repeated_keys
    FROM (
        SELECT
            location,
            date,
            count(*) AS row_count,
            count_if(temperature_2m_max IS NULL) AS null_highs,
            count_if(temperature_2m_min IS NULL) AS null_lows
        FROM IDENTIFIER(:silver)
        GROUP BY location, date
    )
    GROUP BY location
),
failures_by_table AS (
    SELECT
        sum(row_count) AS table_rows,
        map(
            'silver_date_not_null', sum(null_dates),
            'silver_location_not_null', sum(if(seen.location IS NULL, row_count, 0)),
            'silver_temp_max_not_null', sum(null_highs),
            'silver_temp_min_not_null', sum(null_lows),
            'silver_location_accepted', count(seen.location) - count(known.location),
            'silver_key_unique', sum(repeated_keys)
        ) AS tests
    FROM silver_locations AS seen
    LEFT JOIN IDENTIFIER(:locations) AS known ON seen.location = known.location
    UNION ALL
    SELECT
        count(*),
        map(
            'gold_year_month_not_null', count_if(year_month IS NULL),
            'gold_location_not_null', count_if(location IS NULL),
            'gold_days_observed_not_null', count_if(days_observed IS NULL)
        )
    FROM IDENTIFIER(:gold)
)
SELECT
    test_name,
    coalesce(table_rows, 0) AS table_rows,
    coalesce(found, 0) AS failures,
    coalesce(found, 0) = 0 AS passed
FROM failures_by_table
LATERAL VIEW explode(tests) AS test_name, found
