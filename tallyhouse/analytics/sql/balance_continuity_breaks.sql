-- uses: loadable_rows
SELECT transaction_id, account_id, timestamp, lag(transaction_id) OVER w AS previous_id,
       (balance_before_ngn - lag(balance_after_ngn) OVER w)::DECIMAL(24, 2) AS gap_ngn
FROM loadable_rows
WINDOW w AS (PARTITION BY account_id ORDER BY timestamp, source_row)
QUALIFY abs(gap_ngn) > 1
