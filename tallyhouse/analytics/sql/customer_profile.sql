WITH owned AS (
    SELECT * FROM stored_facts JOIN stored_accounts USING (account_id)
), main_channels AS (
    SELECT customer_id, channel AS main_channel
    FROM owned
    WHERE channel IS NOT NULL
    GROUP BY customer_id, channel
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel) = 1
)
SELECT c.customer_id,
       (SELECT count(*) FROM stored_accounts a WHERE a.customer_id = c.customer_id) AS accounts,
       count(transaction_id) AS n,
       coalesce(sum(amount_ngn) FILTER (transaction_type = 'CREDIT'), 0)::DECIMAL(24, 2) AS credit_ngn,
       coalesce(sum(amount_ngn) FILTER (transaction_type IS DISTINCT FROM 'CREDIT'), 0)::DECIMAL(24, 2) AS debit_ngn,
       count(DISTINCT merchant_id) AS merchants, min(timestamp) AS first_at, max(timestamp) AS last_at, main_channel
FROM stored_customers c
LEFT JOIN owned USING (customer_id)
LEFT JOIN main_channels USING (customer_id)
GROUP BY c.customer_id, main_channel
