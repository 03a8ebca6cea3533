-- uses: merchant_rows
SELECT transaction_id, account_id, merchant_name, amount_ngn, lag(transaction_id) OVER w AS previous_id,
       (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS gap_seconds
FROM merchant_rows
WHERE transaction_type != 'CREDIT'
WINDOW w AS (PARTITION BY account_id, merchant_name, amount_ngn ORDER BY timestamp, source_row)
QUALIFY gap_seconds <= 120
