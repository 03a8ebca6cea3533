-- uses: valid_rows
SELECT received_at::DATE AS received_on, count(*) AS n,
       count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay >= 0 AND delay <= 60) AS within_a_minute,
       count(*) FILTER (delay > 60 AND delay <= 3600) AS within_an_hour,
       count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_a_day,
       count(*) FILTER (delay > 86400) AS later,
       max(delay) AS longest_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay FROM valid_rows)
WHERE feed_row IS NOT NULL
GROUP BY 1
