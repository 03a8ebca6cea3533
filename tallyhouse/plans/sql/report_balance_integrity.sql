-- uses: clean_transactions
SELECT balance_integrity_ok, count(*) AS n,
       row_number() OVER (ORDER BY n DESC, balance_integrity_ok)::INT AS position
FROM clean_transactions
GROUP BY balance_integrity_ok
