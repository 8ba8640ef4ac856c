-- Weekly trend (newest fetch wins) carried forward over whole UTC hours, stopping at the last point.
WITH w AS (
  SELECT keyword, date AS times,
         arg_max({'i': interest}, (fetched_at, coalesce(interest, -1))).i AS trend
  FROM trend_exports GROUP BY keyword, date
), n AS (
  SELECT keyword, times, CAST(trend AS DOUBLE) AS trend, lead(times) OVER (PARTITION BY keyword ORDER BY times) AS nxt FROM w
)
SELECT keyword, h AS times, trend
FROM n, unnest(CASE WHEN nxt IS NULL THEN [times]
                    ELSE range(times, nxt, INTERVAL 1 HOUR) END) AS u(h)
