-- uses: clean_transactions
SELECT CASE WHEN tx_year IS NULL THEN 'all' WHEN tx_quarter IS NULL THEN 'year' WHEN tx_month IS NULL THEN 'quarter'
            WHEN transaction_date IS NULL THEN 'month' ELSE 'day' END AS level,
       tx_year, tx_quarter, tx_month, transaction_date, count(*) AS n,
       coalesce(sum(amount_ngn), 0) AS total_ngn,
       count(*) FILTER (fraud_flag) AS frauds, count(DISTINCT account_id) AS accounts
FROM clean_transactions
GROUP BY ROLLUP (tx_year, tx_quarter, tx_month, transaction_date)
