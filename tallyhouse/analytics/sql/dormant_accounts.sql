-- uses: clean_transactions
SELECT *, (coalesce(woke_on, (SELECT max(transaction_date) FROM clean_transactions)) - last_active)::INT AS silent_days
FROM (
    SELECT account_id, transaction_date AS last_active,
           lead(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date) AS woke_on
    FROM clean_transactions
    WHERE account_id IS NOT NULL
    GROUP BY account_id, transaction_date
)
WHERE silent_days >= 90
