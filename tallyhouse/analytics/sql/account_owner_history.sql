-- uses: clean_transactions
WITH marked AS (
    SELECT *, customer_id IS DISTINCT FROM
              lag(customer_id) OVER (PARTITION BY account_id ORDER BY timestamp, source_row) AS starts_run
    FROM clean_transactions
    WHERE account_id IS NOT NULL AND customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY account_id ORDER BY timestamp, source_row) AS version
    FROM marked
)
SELECT account_id, version, customer_id, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY account_id ORDER BY version) AS valid_to, count(*) AS n
FROM numbered
GROUP BY account_id, version, customer_id
