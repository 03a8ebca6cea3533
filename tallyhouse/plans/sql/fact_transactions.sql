-- uses: loadable_rows, dim_merchant, dim_location
SELECT transaction_id, account_id, merchant_id, location_id, timestamp, transaction_date,
       amount_ngn, balance_before_ngn, balance_after_ngn, transaction_type, channel, status, device_id,
       fraud_flag, tx_year, tx_quarter, tx_month, tx_hour, day_of_week, is_weekend, balance_integrity_ok
FROM loadable_rows r
JOIN dim_merchant m
  ON m.merchant_name IS NOT DISTINCT FROM r.merchant_name AND m.merchant_category_code = r.merchant_category_code
JOIN dim_location l
  ON l.location_lga IS NOT DISTINCT FROM r.location_lga AND l.location_state = r.location_state
