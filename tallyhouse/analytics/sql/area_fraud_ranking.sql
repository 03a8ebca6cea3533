-- uses: clean_transactions
SELECT *, rank() OVER (ORDER BY lower_bound DESC) AS position
FROM (
    SELECT location_state, location_lga, count(*) AS n, count(*) FILTER (fraud_flag) AS frauds,
           frauds / n AS fraud_rate,
           if(frauds = 0, 0,
              (2 * frauds + 1.96 ** 2 - 1.96 * sqrt(1.96 ** 2 + 4 * frauds * (1 - fraud_rate)))
                  / (2 * (n + 1.96 ** 2))) AS lower_bound
    FROM clean_transactions
    WHERE fraud_flag IS NOT NULL
    GROUP BY location_state, location_lga
)
