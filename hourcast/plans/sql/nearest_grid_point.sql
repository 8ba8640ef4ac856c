-- Closest grid cell to each shop's box centre; ties to the smaller (ir, ic).
WITH c AS (
  SELECT location, grid_id, string_split(bbox, ',') AS p FROM locations WHERE grid_id IS NOT NULL
), n AS (
  SELECT location, grid_id, (TRY_CAST(trim(p[2]) AS DOUBLE) + TRY_CAST(trim(p[4]) AS DOUBLE)) / 2 AS lat_c,
         (TRY_CAST(trim(p[1]) AS DOUBLE) + TRY_CAST(trim(p[3]) AS DOUBLE)) / 2 AS lon_c
  FROM c WHERE len(p) = 4
), cells AS (SELECT DISTINCT grid_id, ir, ic, lat, lon FROM forecast_grid),
d AS (
  SELECT n.location, n.grid_id, ir, ic, lat, lon, (lat - lat_c) ^ 2 + (lon - lon_c) ^ 2 AS dist2,
         row_number() OVER (PARTITION BY n.location ORDER BY (lat - lat_c) ^ 2 + (lon - lon_c) ^ 2, ir, ic, lat, lon) AS rn
  FROM n JOIN cells USING (grid_id) WHERE lat_c IS NOT NULL AND lon_c IS NOT NULL
)
SELECT location, grid_id, ir, ic, lat, lon, dist2 FROM d WHERE rn = 1
