-- Centre of 'lon0,lat0,lon1,lat1'; NULL unless four numbers.
WITH p AS (
  SELECT location, string_split(bbox, ',') AS parts FROM locations
), n AS (
  SELECT location, len(parts) AS k,
         TRY_CAST(trim(parts[1]) AS DOUBLE) AS a, TRY_CAST(trim(parts[2]) AS DOUBLE) AS b,
         TRY_CAST(trim(parts[3]) AS DOUBLE) AS c, TRY_CAST(trim(parts[4]) AS DOUBLE) AS d
  FROM p
)
SELECT location,
       CASE WHEN k = 4 AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL THEN (a + c) / 2 END AS lon_c,
       CASE WHEN k = 4 AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL THEN (b + d) / 2 END AS lat_c
FROM n
