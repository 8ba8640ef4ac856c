-- Earliest and latest reading time and distinct reading count per station.
WITH z AS (
  SELECT station_id, times[i] AS t
  FROM weather_responses, range(1, len(times) + 1) AS r(i)
)
SELECT station_id, min(t) AS first_time, max(t) AS last_time, count(DISTINCT t) AS readings
FROM z WHERE t IS NOT NULL GROUP BY station_id
