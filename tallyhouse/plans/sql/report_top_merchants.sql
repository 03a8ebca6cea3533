-- uses: clean_transactions
SELECT merchant_name, count(*) AS n, row_number() OVER (ORDER BY n DESC, merchant_name)::INT AS position
FROM clean_transactions
WHERE merchant_name IS NOT NULL
GROUP BY merchant_name
QUALIFY position <= 10
