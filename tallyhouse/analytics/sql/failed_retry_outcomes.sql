-- uses: clean_transactions
SELECT f.transaction_id, f.channel, s.transaction_id AS retry_id, s.channel AS retry_channel,
       (epoch_us(s.timestamp) - epoch_us(f.timestamp)) / 1e6 AS wait_seconds
FROM clean_transactions f
LEFT JOIN (FROM clean_transactions WHERE status = 'SUCCESS') s
  ON s.account_id = f.account_id AND s.amount_ngn = f.amount_ngn AND s.transaction_type = f.transaction_type
 AND s.merchant_name IS NOT DISTINCT FROM f.merchant_name
 AND (s.timestamp, s.source_row) > (f.timestamp, f.source_row) AND s.timestamp <= f.timestamp + INTERVAL 1 HOUR
WHERE f.status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY f.transaction_id ORDER BY s.timestamp, s.source_row) = 1
