-- One reading per station and time from the newest fetch, ties to the larger response.
WITH z AS (
  SELECT response_id, station_id, fetched_at,
         times[i] AS t, temp[i] AS tv, precip[i] AS pv
  FROM weather_responses, range(1, greatest(len(times), len(temp), len(precip)) + 1) AS r(i)
), w AS (
  SELECT station_id, t,
         arg_max({'tv': CASE WHEN isnan(tv) THEN NULL ELSE tv END,
                  'pv': CASE WHEN isnan(pv) THEN NULL ELSE pv END}, (fetched_at, response_id)) AS s
  FROM z WHERE t IS NOT NULL
  GROUP BY station_id, t
)
SELECT station_id, t AS times, s.tv AS temp_vals, s.pv AS precip_vals FROM w
