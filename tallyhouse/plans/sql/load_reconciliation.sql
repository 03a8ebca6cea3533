-- uses: judged_rows, first_copies, loadable_rows
SELECT date_trunc('month', raw.parsed)::DATE AS month,
       count(*) AS raw_rows,
       count(*) - count(clean.source_row) AS dropped_rows,
       count(*) FILTER (clean.broken_rules != '') AS quarantined_rows,
       count(loaded.source_row) AS loaded_rows,
       coalesce(sum(clean.amount_ngn), 0) AS clean_ngn,
       coalesce(sum(clean.amount_ngn) FILTER (clean.broken_rules != ''), 0) AS quarantined_ngn,
       coalesce(sum(loaded.amount_ngn), 0)::DECIMAL(24, 2) AS loaded_ngn
FROM judged_rows raw
LEFT JOIN first_copies clean ON clean.source_row = raw.source_row
LEFT JOIN loadable_rows loaded ON loaded.source_row = raw.source_row
WHERE raw.source_row IS NOT NULL
GROUP BY 1
