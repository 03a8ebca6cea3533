-- uses: clean_transactions
SELECT transaction_id, account_id, location_state, fraud_flag, lag(transaction_id) OVER w AS previous_id,
       lag(location_state) OVER w AS previous_state,
       (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS gap_seconds
FROM clean_transactions
WHERE account_id IS NOT NULL AND location_state NOT IN ('UNKNOWN', '')
WINDOW w AS (PARTITION BY account_id ORDER BY timestamp, source_row)
QUALIFY previous_state != location_state AND gap_seconds <= 3600
