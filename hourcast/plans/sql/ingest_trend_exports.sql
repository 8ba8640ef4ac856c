-- Newest fetch per keyword and week; the largest non-NULL interest among its copies.
WITH w AS (
  SELECT keyword, date,
         arg_max({'i': interest, 'p': is_partial}, (fetched_at, coalesce(interest, -1))) AS s,
         max(fetched_at) AS f
  FROM trend_exports
  GROUP BY keyword, date
)
SELECT keyword, date AS times, CAST(s.i AS DOUBLE) AS trend, s.p AS is_partial, f AS fetched_at
FROM w
