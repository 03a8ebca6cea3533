-- uses: stream_clean
SELECT account_id,
       last(balance_after_ngn ORDER BY timestamp, feed_row) AS balance_ngn, max(timestamp) AS as_of,
       last(transaction_id ORDER BY timestamp, feed_row) AS transaction_id, count(*) AS n,
       count(*) FILTER (timestamp < latest_so_far) AS out_of_order
FROM (
    SELECT *, max(timestamp) OVER (PARTITION BY account_id ORDER BY feed_row) AS latest_so_far
    FROM stream_clean
    WHERE account_id IS NOT NULL AND NOT isnan(balance_after_ngn)
)
GROUP BY account_id
