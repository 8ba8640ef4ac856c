-- Request window text in UTC.
SELECT response_id, strftime(timezone('UTC', start_time), '%Y-%m-%dT%H:%M:%SZ') AS start_text,
       strftime(timezone('UTC', end_time), '%Y-%m-%dT%H:%M:%SZ') AS end_text
FROM weather_responses
