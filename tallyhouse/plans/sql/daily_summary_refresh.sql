-- uses: fact_upsert
SELECT transaction_date, channel, count(*) AS n, coalesce(sum(amount_ngn), 0)::DECIMAL(24, 2) AS total_ngn,
       count(*) FILTER (fraud_flag) AS frauds
FROM fact_upsert
GROUP BY transaction_date, channel
