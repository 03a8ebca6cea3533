-- uses: clean_transactions
SELECT status, count(*) AS n, row_number() OVER (ORDER BY n DESC, status)::INT AS position
FROM clean_transactions
GROUP BY status
