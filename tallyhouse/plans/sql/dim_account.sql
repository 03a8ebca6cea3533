-- uses: loadable_rows
SELECT account_id, arg_min(customer_id, source_row) AS customer_id FROM loadable_rows GROUP BY account_id
