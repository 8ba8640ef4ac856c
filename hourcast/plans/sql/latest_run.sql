-- Every row of each grid's newest run.
SELECT g.* FROM forecast_grid g
JOIN (SELECT grid_id, max(run) AS run FROM forecast_grid GROUP BY grid_id) m USING (grid_id, run)
