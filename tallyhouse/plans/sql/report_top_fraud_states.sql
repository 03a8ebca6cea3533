-- uses: clean_transactions
SELECT location_state, round_even(avg(fraud_flag::DOUBLE) * 10000, 0) / 10000 AS fraud_rate,
       row_number() OVER (ORDER BY fraud_rate DESC NULLS LAST, location_state)::INT AS position
FROM clean_transactions
GROUP BY location_state
QUALIFY position <= 10
