-- uses: clean_transactions, warehouse_load
SELECT 'full_snapshot' AS output, count(*) AS n_rows, 17 AS n_columns FROM raw_transactions
UNION ALL
SELECT 'sample_snapshot', round_even(count(*) / 10, 0)::BIGINT, 17 FROM raw_transactions
UNION ALL
SELECT 'clean_snapshot', count(*), 25 FROM clean_transactions
UNION ALL
SELECT tbl, cnt, CASE tbl WHEN 'dim_customer' THEN 1 WHEN 'dim_account' THEN 2
                          WHEN 'fact_transactions' THEN 21 ELSE 3 END
FROM warehouse_load
