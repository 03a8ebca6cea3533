-- uses: judged_rows, clean_transactions
SELECT raw.*, coalesce(fault, 'duplicate') AS reason, if(fault IS NULL, kept.source_row, NULL) AS kept_row
FROM raw_transactions raw
JOIN judged_rows USING (source_row)
LEFT JOIN clean_transactions kept ON kept.transaction_id = raw.transaction_id
WHERE raw.source_row NOT IN (SELECT source_row FROM clean_transactions)
