-- uses: on_time_rows
SELECT date_trunc('hour', timestamp) AS hour_start, channel, count(*) AS n, sum(amount_ngn) AS total_ngn,
       count(*) FILTER (status = 'FAILED') AS failed, avg(fraud_flag::DOUBLE) AS fraud_rate
FROM on_time_rows
GROUP BY ALL
