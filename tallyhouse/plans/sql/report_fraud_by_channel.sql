-- uses: clean_transactions
SELECT channel, round_even(rate * 10000, 0) / 10000 AS fraud_rate,
       row_number() OVER (ORDER BY rate DESC NULLS LAST, channel)::INT AS position
FROM (SELECT channel, avg(fraud_flag::DOUBLE) AS rate FROM clean_transactions GROUP BY channel)
