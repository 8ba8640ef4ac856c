-- Hourly horizon per request from the request time rounded half-to-even to the hour.
WITH r AS (
  SELECT request_id, horizon_days, epoch_us(requested_at) AS us FROM forecast_requests
), a AS (
  SELECT request_id, horizon_days,
         (us // 3600000000) + CASE WHEN us % 3600000000 > 1800000000
                                     OR (us % 3600000000 = 1800000000 AND (us // 3600000000) % 2 = 1)
                                   THEN 1 ELSE 0 END AS h
  FROM r
)
SELECT request_id, make_timestamptz((h + k) * 3600000000) AS times
FROM a, range(0, 24 * horizon_days + 1) AS s(k)
