-- uses: accepted_messages
WITH pending AS (
    SELECT * FROM accepted_messages
    WHERE status = 'PENDING'
    QUALIFY feed_row = min(feed_row) OVER (PARTITION BY transaction_id)
)
SELECT p.transaction_id, p.feed_row AS pending_row, coalesce(s.status, 'UNSETTLED') AS outcome,
       s.feed_row AS settled_row, (epoch_us(s.received_at) - epoch_us(p.received_at)) / 1e6 AS wait_seconds
FROM pending p
LEFT JOIN (FROM accepted_messages WHERE status IN ('SUCCESS', 'FAILED', 'REVERSED')) s
  ON s.transaction_id = p.transaction_id AND s.feed_row > p.feed_row
 AND s.received_at BETWEEN p.received_at AND p.received_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY s.feed_row) = 1
