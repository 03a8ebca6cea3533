-- uses: loadable_rows
SELECT DISTINCT customer_id FROM loadable_rows
