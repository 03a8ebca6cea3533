-- uses: accepted_messages
WITH merged AS (
    SELECT *, false AS is_new FROM stored_accounts
    UNION ALL
    SELECT account_id, arg_min(customer_id, feed_row), true
    FROM accepted_messages
    WHERE account_id NOT IN (SELECT account_id FROM stored_accounts)
    GROUP BY account_id
)
SELECT *,
       coalesce(customer_id IN (SELECT customer_id FROM accepted_messages EXCEPT FROM stored_customers), false)
           AS customer_is_new,
       (SELECT count(DISTINCT m.customer_id) FROM accepted_messages m
        WHERE m.account_id = merged.account_id AND m.customer_id IS DISTINCT FROM merged.customer_id)
           AS other_customers
FROM merged
