-- uses: loadable_rows
WITH day_ends AS (
    SELECT account_id, transaction_date, last(balance_after_ngn ORDER BY timestamp, source_row) AS balance
    FROM loadable_rows
    WHERE balance_after_ngn IS NOT NULL
    GROUP BY ALL
), every_day AS (
    SELECT account_id,
           unnest(generate_series(min(transaction_date), (SELECT max(transaction_date) FROM day_ends),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM day_ends
    GROUP BY account_id
)
SELECT d.account_id, date_trunc('month', day)::DATE AS month, count(*)::INT AS days,
       sum(balance)::DOUBLE / count(*) AS mean_balance_ngn, min(balance) AS min_balance_ngn,
       (count(*) FILTER (balance < 0))::INT AS overdrawn_days
FROM every_day d
ASOF JOIN day_ends e ON d.account_id = e.account_id AND d.day >= e.transaction_date
GROUP BY 1, 2
