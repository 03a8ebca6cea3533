-- uses: leniently_judged_rows AS judged_rows, valid_rows
FROM valid_rows
QUALIFY source_row = min(source_row) OVER (PARTITION BY source_table, transaction_id)
