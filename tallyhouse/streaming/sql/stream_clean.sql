-- uses: valid_rows
SELECT feed_row, received_at, * EXCLUDE (source_row, feed_row, received_at, broken_rules)
FROM valid_rows
WHERE feed_row IN (SELECT min(feed_row) FROM valid_rows GROUP BY transaction_id)
