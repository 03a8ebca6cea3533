-- uses: clean_transactions
WITH day_first AS (
    SELECT transaction_id, source_row, try_strptime(timestamp, '%d/%m/%Y %H:%M:%S') AS parsed, amount_ngn
    FROM raw_transactions
    WHERE regexp_full_match(timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d') AND year(parsed) > 0
      AND transaction_id IS NOT NULL AND amount_ngn > 0 AND NOT isnan(amount_ngn)
    QUALIFY source_row = min(source_row) OVER (PARTITION BY transaction_id)
)
SELECT d.transaction_id, d.source_row, d.parsed AS timestamp, d.amount_ngn, kept.source_row AS replaces_row
FROM day_first d
LEFT JOIN clean_transactions kept USING (transaction_id)
WHERE kept.source_row IS NULL OR d.source_row < kept.source_row
