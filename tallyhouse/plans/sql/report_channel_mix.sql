-- uses: clean_transactions
SELECT channel, count(*) AS n, row_number() OVER (ORDER BY n DESC, channel)::INT AS position
FROM clean_transactions
GROUP BY channel
