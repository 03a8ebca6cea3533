-- uses: feed_latest_versions, surrogate_key_merge
SELECT * FROM stored_facts WHERE transaction_id NOT IN (SELECT transaction_id FROM feed_latest_versions)
UNION ALL
SELECT transaction_id, account_id,
       (SELECT min(member_id) FROM surrogate_key_merge
        WHERE dimension = 'merchant' AND name IS NOT DISTINCT FROM merchant_name AND detail = merchant_category_code),
       (SELECT min(member_id) FROM surrogate_key_merge
        WHERE dimension = 'location' AND name IS NOT DISTINCT FROM location_lga AND detail = location_state),
       timestamp, transaction_date,
       try_cast(amount_ngn::VARCHAR AS DECIMAL(14, 2)),
       try_cast(balance_before_ngn::VARCHAR AS DECIMAL(14, 2)),
       try_cast(balance_after_ngn::VARCHAR AS DECIMAL(14, 2)),
       transaction_type, channel, status, device_id, fraud_flag, tx_year, tx_quarter, tx_month, tx_hour,
       day_of_week, is_weekend = 1, balance_integrity_ok = 1
FROM feed_latest_versions
