-- uses: merchant_rows
WITH numbered AS (
    SELECT account_id, merchant_name, amount_ngn, date_trunc('month', timestamp)::DATE AS month,
           tx_year * 12 + tx_month
               - dense_rank() OVER (PARTITION BY account_id, merchant_name, amount_ngn ORDER BY month) AS streak
    FROM merchant_rows
    WHERE transaction_type != 'CREDIT'
)
SELECT account_id, merchant_name, amount_ngn, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month)::INT AS months, count(*) AS n
FROM numbered
GROUP BY account_id, merchant_name, amount_ngn, streak
HAVING months >= 3
