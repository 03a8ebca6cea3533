-- uses: on_time_rows
SELECT account_id, window_start, count(*) AS n, sum(amount_ngn) AS total_ngn
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM on_time_rows
    WHERE account_id IS NOT NULL AND transaction_type != 'CREDIT'
)
GROUP BY account_id, window_start
HAVING n >= 5
