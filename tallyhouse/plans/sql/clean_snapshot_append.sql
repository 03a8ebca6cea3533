-- uses: valid_rows
SELECT * EXCLUDE (feed_row, received_at, narration, broken_rules), feed_row, received_at, narration
FROM valid_rows
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_row NULLS LAST, feed_row) = 1
