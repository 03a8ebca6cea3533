-- uses: clean_transactions
SELECT transaction_type, count(*) AS n,
       round_even(sum(amount_ngn ORDER BY amount_ngn) * 100, 0) / 100 AS total_ngn,
       round_even(sum(amount_ngn ORDER BY amount_ngn) / count(*) * 100, 0) / 100 AS mean_ngn,
       row_number() OVER (ORDER BY transaction_type)::INT AS position
FROM clean_transactions
GROUP BY transaction_type
