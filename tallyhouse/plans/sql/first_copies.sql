-- uses: valid_rows
SELECT * EXCLUDE (feed_row, received_at, narration)
FROM valid_rows
WHERE source_row IN (SELECT min(source_row) FROM valid_rows GROUP BY transaction_id)
