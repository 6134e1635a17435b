"""Reference DuckDB SQL for this package's queries, used by the tests to compute expected results."""

from cirrolake.sources.expected_sql import METRICS, exact_mean_sql, exact_ratio_sql

_UNPIVOTED_METRICS_SQL = (
    f"(SELECT * FROM weather_daily UNPIVOT (value FOR metric IN ({METRICS})))"
)

_DISTANCES_SQL = """(
    SELECT a.location, b.location AS neighbour, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM locations AS a JOIN locations AS b ON a.location <> b.location)"""


def _run(partition_key: str) -> str:
    return f"date - (row_number() OVER (PARTITION BY {partition_key} ORDER BY date))::INTEGER AS run"


PERIOD_ROLLUP_SQL = """
WITH periods AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
           unnest([strftime(date, '%Y-%m'), strftime(date, '%Y-Q') || quarter(date),
                   strftime(date, '%Y'), 'all']) AS period
    FROM weather_daily)
SELECT grain, period, location,
       avg(temperature_2m_max) AS avg_temp_max_c, avg(temperature_2m_min) AS avg_temp_min_c,
       max(temperature_2m_max) AS max_temp_max_c, min(temperature_2m_min) AS min_temp_min_c,
       fsum(precipitation_sum) AS total_precipitation_mm,
       count(*) FILTER (precipitation_sum > 0) AS days_with_precipitation,
       count(*) AS days_observed, count(DISTINCT location) AS location_count
FROM periods GROUP BY grain, period, ROLLUP (location)
"""

MONTHLY_ANOMALIES_SQL = f"""
WITH means AS (
    SELECT location, metric, date_trunc('month', date) AS first_day, avg(value) AS month_mean
    FROM {_UNPIVOTED_METRICS_SQL} GROUP BY ALL)
SELECT location, strftime(first_day, '%Y-%m') AS year_month, metric, month_mean,
       avg(month_mean) OVER same_month AS normal, (count(*) OVER same_month)::INTEGER AS normal_years,
       month_mean - avg(month_mean) OVER same_month AS anomaly,
       month_mean - (
           SELECT month_mean FROM means
           WHERE location = own.location AND metric = own.metric
             AND first_day = own.first_day - INTERVAL 1 YEAR) AS year_change
FROM means AS own
WINDOW same_month AS (PARTITION BY location, metric, month(first_day))
"""

MONTHLY_LOCATION_RANKING_SQL = f"""
WITH entries AS (
    SELECT strftime(date, '%Y-%m') AS year_month, location,
           CASE metric WHEN 'temperature_2m_max' THEN 'hottest'
                       WHEN 'temperature_2m_min' THEN 'coldest' ELSE 'wettest' END AS category,
           CASE metric WHEN 'precipitation_sum' THEN {exact_ratio_sql("value", "1")}
                       ELSE {exact_mean_sql("value")} END AS score,
           count(*) AS value_count
    FROM {_UNPIVOTED_METRICS_SQL} GROUP BY year_month, location, metric)
SELECT year_month, category, (row_number() OVER (
           PARTITION BY year_month, category
           ORDER BY CASE category WHEN 'coldest' THEN score ELSE -score END, location))::INTEGER AS position,
       location, score AS value, value_count
FROM entries QUALIFY position <= 10
"""

GRID_CELL_SUMMARY_SQL = """
SELECT (floor(latitude / 5) * 5)::INTEGER AS cell_lat, (floor(longitude / 5) * 5)::INTEGER AS cell_lon,
       year_month, count(*) AS location_count,
       avg(high) AS avg_temp_max_c, avg(low) AS avg_temp_min_c, avg(rain) AS avg_precipitation_mm
FROM locations JOIN (
    SELECT location, strftime(date, '%Y-%m') AS year_month, avg(temperature_2m_max) AS high,
           avg(temperature_2m_min) AS low, avg(precipitation_sum) AS rain
    FROM weather_daily GROUP BY ALL) USING (location)
GROUP BY ALL
"""

ROLLING_WEATHER_SQL = """
SELECT date, location, avg(temperature_2m_max) OVER last_7 AS temp_max_7d_c,
       (count(temperature_2m_max) OVER last_7)::INTEGER AS temp_days_7d,
       sum(precipitation_sum) OVER last_30 AS precipitation_30d_mm,
       sum(precipitation_sum) OVER (PARTITION BY location, year(date) ORDER BY date) AS precipitation_ytd_mm,
       temperature_2m_max - max(temperature_2m_max) OVER day_before AS temp_max_change_c
FROM weather_daily
WINDOW last_7 AS (PARTITION BY location ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY location ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING),
       day_before AS (PARTITION BY location ORDER BY date
                      RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

HEAT_WAVES_SQL = f"""
WITH thresholds AS (
    SELECT location, min(temperature_2m_max) AS threshold_c
    FROM (SELECT * FROM weather_daily WHERE temperature_2m_max IS NOT NULL
          QUALIFY 10 * count(*) OVER (PARTITION BY location ORDER BY temperature_2m_max)
                  >= 9 * count(*) OVER (PARTITION BY location))
    GROUP BY location),
hot AS (
    SELECT *, {_run("location")} FROM weather_daily JOIN thresholds USING (location)
    WHERE temperature_2m_max > threshold_c)
SELECT location, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS day_count,
       threshold_c, max(temperature_2m_max) AS peak_c,
       first(date ORDER BY temperature_2m_max DESC, date) AS peak_date
FROM hot GROUP BY location, run, threshold_c HAVING count(*) >= 3
"""

DRY_AND_WET_SPELLS_SQL = f"""
WITH known AS (
    SELECT *, CASE WHEN precipitation_sum > 0 THEN 'wet' ELSE 'dry' END AS kind
    FROM weather_daily WHERE precipitation_sum IS NOT NULL),
spells AS (
    SELECT location, min(date) AS start_date, max(date) AS end_date, kind,
           count(*)::INTEGER AS day_count, sum(precipitation_sum) AS total_precipitation_mm
    FROM (SELECT *, {_run("location, kind")} FROM known) GROUP BY location, kind, run)
SELECT spells.*, earlier.date IS NOT NULL AND later.date IS NOT NULL AS is_closed
FROM spells
LEFT JOIN known AS earlier ON earlier.location = spells.location AND earlier.date = start_date - 1
LEFT JOIN known AS later ON later.location = spells.location AND later.date = end_date + 1
"""

RECORD_DAYS_SQL = f"""
WITH scored AS (
    SELECT *, CASE metric WHEN 'temperature_2m_min' THEN -value ELSE value END AS score FROM {_UNPIVOTED_METRICS_SQL}),
compared AS (
    SELECT *, count(*) OVER earlier AS earlier_values,
           max({{'score': score, 'age': -epoch(date), 'value': value, 'date': date}}) OVER earlier AS best
    FROM scored
    WINDOW earlier AS (
        PARTITION BY location, metric ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT location, CASE metric WHEN 'temperature_2m_max' THEN 'heat'
                             WHEN 'temperature_2m_min' THEN 'cold' ELSE 'precipitation' END AS kind,
       date, value, best.value AS previous_record, best.date AS previous_date
FROM compared WHERE earlier_values >= 365 AND score > best.score
"""

YEARLY_CLIMATE_INDICES_SQL = """
WITH spans AS (
    SELECT *, (temperature_2m_max + temperature_2m_min) / 2 AS day_mean,
           CASE WHEN count(precipitation_sum) OVER five = 5 THEN sum(precipitation_sum) OVER five END AS total
    FROM weather_daily
    WINDOW five AS (PARTITION BY location, year(date) ORDER BY date RANGE INTERVAL 4 DAYS PRECEDING))
SELECT location, year(date)::INTEGER AS year, count(*) AS days_observed,
       count(*) FILTER (temperature_2m_min < 0) AS frost_days,
       count(*) FILTER (temperature_2m_max > 25) AS summer_days,
       count(*) FILTER (precipitation_sum >= 10) AS heavy_rain_days,
       sum(greatest(18 - day_mean, 0)) FILTER (day_mean IS NOT NULL) AS heating_degree_days,
       sum(greatest(day_mean - 18, 0)) FILTER (day_mean IS NOT NULL) AS cooling_degree_days,
       max(total) AS max_5day_precipitation_mm
FROM spans GROUP BY 1, 2
"""

GAP_INTERPOLATION_SQL = f"""
WITH steps AS (
    SELECT *, lag(date) OVER in_order AS before_date, lag(value) OVER in_order AS before_value
    FROM {_UNPIVOTED_METRICS_SQL} WHERE metric <> 'precipitation_sum'
    WINDOW in_order AS (PARTITION BY location, metric ORDER BY date))
SELECT location, metric, before_date + step::INTEGER AS date,
       before_value + (value - before_value) * step / (date - before_date) AS value,
       before_date, date AS after_date
FROM (SELECT *, unnest(range(1, date - before_date)) AS step FROM steps WHERE date - before_date <= 8)
"""

STUCK_READINGS_SQL = f"""
SELECT location, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS day_count,
       temperature_2m_max, temperature_2m_min
FROM (SELECT *, {_run("location, temperature_2m_max, temperature_2m_min")} FROM weather_daily
      WHERE temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL)
GROUP BY location, temperature_2m_max, temperature_2m_min, run HAVING count(*) >= 4
"""

NEAREST_LOCATIONS_SQL = f"""
SELECT location, (row_number() OVER (
           PARTITION BY location ORDER BY round(distance_km, 6), neighbour))::INTEGER AS position,
       neighbour, distance_km
FROM {_DISTANCES_SQL} QUALIFY position <= 3
"""

NEIGHBOUR_OUTLIERS_SQL = f"""
SELECT own.date, own.location, own.temperature_2m_max,
       count(other.temperature_2m_max)::INTEGER AS neighbour_count,
       median(other.temperature_2m_max) AS neighbour_median_c,
       round(own.temperature_2m_max - neighbour_median_c, 2) AS deviation_c
FROM weather_daily AS own
JOIN {_DISTANCES_SQL} AS pairs ON pairs.location = own.location AND distance_km <= 50
JOIN weather_daily AS other ON other.location = neighbour AND other.date = own.date
GROUP BY 1, 2, 3 HAVING neighbour_count >= 3 AND abs(deviation_c) > 8
"""

LOCATION_GROUPS_SQL = f"""
WITH RECURSIVE links AS (SELECT * FROM {_DISTANCES_SQL} WHERE distance_km <= 20),
reachable AS (
    SELECT location, location AS other FROM locations
    UNION
    SELECT reachable.location, neighbour FROM reachable JOIN links ON links.location = other)
SELECT location, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.location = reachable.location) AS link_count
FROM reachable GROUP BY location
"""
