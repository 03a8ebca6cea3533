-- uses: clean_transactions
SELECT day_of_week, tx_hour, (day_of_week >= 5)::INT AS is_weekend, count(transaction_id) AS n,
       coalesce(sum(amount_ngn), 0) AS total_ngn,
       n / (SELECT nullif(count(*), 0) FROM clean_transactions) AS share, avg(fraud_flag::DOUBLE) AS fraud_rate
FROM (SELECT (range // 24)::INT AS day_of_week, (range % 24)::INT AS tx_hour FROM range(168))
LEFT JOIN clean_transactions USING (day_of_week, tx_hour)
GROUP BY day_of_week, tx_hour
