-- Promotions by ISO week of UTC hours 2025-01-01 .. 2025-12-31.
SELECT l.location, timezone('UTC', t) AS times,
       weekofyear(t) BETWEEN 41 AND 51 AS si_promo,
       weekofyear(t) BETWEEN 40 AND 51 AS pr_promo,
       weekofyear(t) = 44 AS ha_promo
FROM locations l,
     unnest(range(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-12-31 01:00:00', INTERVAL 1 HOUR)) AS r(t)
