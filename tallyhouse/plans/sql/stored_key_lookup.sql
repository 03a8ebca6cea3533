-- uses: clean_transactions
SELECT transaction_id, min(merchant_id) AS merchant_id, min(location_id) AS location_id
FROM clean_transactions c
LEFT JOIN stored_merchants m
  ON m.merchant_name IS NOT DISTINCT FROM c.merchant_name AND m.merchant_category_code = c.merchant_category_code
LEFT JOIN stored_locations l
  ON l.location_lga IS NOT DISTINCT FROM c.location_lga AND l.location_state = c.location_state
GROUP BY transaction_id
