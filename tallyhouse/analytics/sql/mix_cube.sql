-- uses: clean_transactions
SELECT transaction_type, channel, status, count(*) AS n, sum(amount_ngn) AS total_ngn,
       list(amount_ngn ORDER BY amount_ngn)[(count(*) + 1) // 2] AS median_ngn,
       avg(fraud_flag::DOUBLE) AS fraud_rate, avg(balance_integrity_ok) AS integrity_rate
FROM clean_transactions
GROUP BY CUBE (transaction_type, channel, status)
HAVING count(*) > 0
