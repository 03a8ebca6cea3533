SELECT tx_year, tx_month, location_state, merchant_category_code, count(*) AS n,
       coalesce(sum(amount_ngn), 0)::DECIMAL(24, 2) AS total_ngn, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (fraud_flag) AS frauds
FROM stored_facts
LEFT JOIN stored_accounts USING (account_id)
LEFT JOIN stored_merchants USING (merchant_id)
LEFT JOIN stored_locations USING (location_id)
GROUP BY tx_year, tx_month, location_state, merchant_category_code
