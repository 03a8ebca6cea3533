-- uses: clean_transactions
SELECT channel, device_age, count(*) AS n, count(*) FILTER (fraud_flag) AS frauds,
       avg(fraud_flag::DOUBLE) AS fraud_rate
FROM (
    SELECT *, CASE WHEN device_id IS NULL OR device_id = 'UNKNOWN' THEN 'none'
                   WHEN timestamp < min(timestamp) OVER (PARTITION BY account_id, device_id) + INTERVAL 24 HOUR
                   THEN 'new' ELSE 'known' END AS device_age
    FROM clean_transactions
    WHERE account_id IS NOT NULL
)
GROUP BY channel, device_age
