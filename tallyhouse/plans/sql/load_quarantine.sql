-- uses: first_copies
SELECT transaction_id, source_row, broken_rules FROM first_copies WHERE broken_rules != ''
