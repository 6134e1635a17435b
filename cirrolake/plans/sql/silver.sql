-- The latest load's reading of each location and day. Structs compare field by field with nulls
-- lowest, and the maximum is taken per input partition first, so a hot day shuffles few rows.
SELECT
    date,
    location,
    newest.temperature_2m_max,
    newest.temperature_2m_min,
    newest.precipitation_sum,
    newest.load_id AS ingestion_load_id,
    CAST(:run_time AS TIMESTAMP_NTZ) AS updated_at
FROM (
    SELECT
        location,
        date,
        max(struct(load_id, row_id, temperature_2m_max, temperature_2m_min, precipitation_sum)) AS newest
    FROM IDENTIFIER(:staging)
    GROUP BY location, date
)
