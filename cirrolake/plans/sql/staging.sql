-- Bronze rows that have a location and name a real day, with the day typed.
SELECT *
FROM (
    SELECT
        try_cast(date AS DATE) AS date,
        location,
        temperature_2m_max,
        temperature_2m_min,
        precipitation_sum,
        _dlt_load_id AS load_id,
        _dlt_id AS row_id
    FROM IDENTIFIER(:bronze)
    WHERE location IS NOT NULL
      AND date RLIKE r'\A *(?!0000)\d{4}-\d\d?-\d\d? *\z'
)
WHERE date IS NOT NULL
