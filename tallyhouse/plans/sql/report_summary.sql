-- uses: clean_transactions
SELECT count(*) AS n_rows, min(timestamp) AS period_start, max(timestamp) AS period_end
FROM clean_transactions
