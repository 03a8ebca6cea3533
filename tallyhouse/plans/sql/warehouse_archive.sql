WITH old AS (FROM stored_facts WHERE transaction_date < DATE '2023-07-01')
SELECT 'stored_facts' AS tbl, transaction_id AS row_key,
       (NOT EXISTS (FROM old WHERE transaction_id = f.transaction_id))::BIGINT AS live_rows,
       EXISTS (FROM old WHERE transaction_id = f.transaction_id)::BIGINT AS archived_rows
FROM stored_facts f
UNION ALL
SELECT 'stored_accounts', account_id, 1, EXISTS (FROM old WHERE account_id = a.account_id)::BIGINT
FROM stored_accounts a
UNION ALL
SELECT 'stored_customers', customer_id, 1,
       EXISTS (FROM old JOIN stored_accounts USING (account_id) WHERE customer_id = c.customer_id)::BIGINT
FROM stored_customers c
UNION ALL
SELECT 'stored_merchants', merchant_id::VARCHAR, 1,
       EXISTS (FROM old WHERE merchant_id = m.merchant_id)::BIGINT
FROM stored_merchants m
UNION ALL
SELECT 'stored_locations', location_id::VARCHAR, 1,
       EXISTS (FROM old WHERE location_id = l.location_id)::BIGINT
FROM stored_locations l
