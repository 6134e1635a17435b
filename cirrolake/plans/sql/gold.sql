-- The monthly summary. Sums are taken in decimals, so that row order cannot tip a rounding.
-- This path checks no values: a month with one too large for a decimal is summed in doubles.
WITH months AS (
    SELECT
        trunc(date, 'month') AS first_day,
        location,
        count(*) AS days,
        count_if(rain > 0) AS wet_days,
        max(high) AS highest,
        min(low) AS lowest,
        if(max(abs(high)) < 1e14, round(sum(exact_high) / count(high), 2), avg(high)) AS mean_high,
        if(max(abs(low)) < 1e14, round(sum(exact_low) / count(low), 2), avg(low)) AS mean_low,
        if(max(abs(rain)) < 1e14, round(sum(exact_rain) / count(rain), 2), avg(rain)) AS mean_rain,
        if(max(abs(rain)) < 1e14, round(sum(exact_rain), 2), sum(rain)) AS total_rain
    FROM (
        SELECT
            date,
            location,
            temperature_2m_max AS high,
            temperature_2m_min AS low,
            precipitation_sum AS rain,
            try_cast(temperature_2m_max AS DECIMAL(32, 18)) AS exact_high,
            try_cast(temperature_2m_min AS DECIMAL(32, 18)) AS exact_low,
            try_cast(precipitation_sum AS DECIMAL(32, 18)) AS exact_rain
        FROM IDENTIFIER(:silver)
    )
    GROUP BY ALL
)
SELECT
    left(CAST(first_day AS STRING), 7) AS year_month,
    location,
    mean_high AS avg_temp_max_c,
    mean_low AS avg_temp_min_c,
    round(highest, 2) AS max_temp_max_c,
    round(lowest, 2) AS min_temp_min_c,
    total_rain AS total_precipitation_mm,
    mean_rain AS avg_precipitation_mm,
    wet_days AS days_with_precipitation,
    days AS days_observed
FROM months
