-- uses: valid_rows
SELECT feed_row, received_at, * EXCLUDE (source_row, feed_row, received_at, narration, broken_rules)
FROM valid_rows
WHERE feed_row IS NOT NULL AND broken_rules = ''
