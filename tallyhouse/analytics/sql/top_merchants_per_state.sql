-- uses: clean_transactions
SELECT location_state, month,
       row_number() OVER (PARTITION BY location_state, month ORDER BY n DESC, merchant_name)::INT AS position,
       merchant_name, n, n / sum(n) OVER (PARTITION BY location_state, month) AS share
FROM (
    SELECT location_state, date_trunc('month', timestamp)::DATE AS month, merchant_name, count(*) AS n
    FROM clean_transactions
    WHERE merchant_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
