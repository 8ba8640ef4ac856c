-- Temperature (level 2) and rain (level 10) per grid, run, time and cell.
SELECT grid_id, run, times, ir, ic,
       max(CASE WHEN level = 2 AND parameter = '2 metre temperature' THEN value END) AS temp_k,
       max(CASE WHEN level = 10 AND parameter = 'surface precipitation amount, rain, convective' THEN value END) AS precip
FROM forecast_grid
WHERE (level = 2 AND parameter = '2 metre temperature')
   OR (level = 10 AND parameter = 'surface precipitation amount, rain, convective')
GROUP BY ALL
