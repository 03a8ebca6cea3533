-- uses: clean_transactions
WITH calendar AS (
    SELECT channel,
           unnest((SELECT generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)
                   FROM clean_transactions))::DATE AS day
    FROM (SELECT DISTINCT channel FROM clean_transactions)
)
SELECT c.channel, day AS transaction_date,
       count(*) FILTER (t.transaction_date = day) AS n,
       count(*) FILTER (t.transaction_date = day AND status = 'FAILED') AS failed,
       count(transaction_id) AS n_7d,
       avg((status = 'FAILED')::DOUBLE) AS failure_rate_7d,
       avg(fraud_flag::DOUBLE) AS fraud_rate_7d
FROM calendar c
LEFT JOIN clean_transactions t ON t.channel = c.channel AND t.transaction_date BETWEEN day - 6 AND day
GROUP BY c.channel, day
