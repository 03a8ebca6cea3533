-- uses: judged_rows
SELECT count(*) AS rows_in,
       count(*) FILTER (fault IN ('null_id', 'bad_timestamp')) AS missing_key,
       count(*) FILTER (fault IN ('missing_amount', 'non_positive_amount')) AS bad_amount,
       count(*) FILTER (fault IS NULL) - count(DISTINCT transaction_id) FILTER (fault IS NULL) AS duplicates,
       count(DISTINCT transaction_id) FILTER (fault IS NULL) AS rows_kept
FROM judged_rows
WHERE source_row IS NOT NULL
