-- uses: valid_rows
WITH cells AS (
    FROM (
        SELECT transaction_id, source_row,
               COLUMNS('^(account_id|customer_id|timestamp|.*_ngn|transaction_type|channel|status|'
                       || 'merchant_.*|location_.*|device_id|fraud_flag)$')::VARCHAR
        FROM valid_rows
        WHERE source_row IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (transaction_id, source_row))))
), differences AS (
    SELECT *, first(source_row) OVER copies AS kept_row
    FROM cells
    WINDOW copies AS (PARTITION BY transaction_id, name ORDER BY source_row)
    QUALIFY value IS DISTINCT FROM first(value) OVER copies
)
SELECT transaction_id, source_row, kept_row, string_agg(name, ',' ORDER BY name) AS differing_columns
FROM differences
GROUP BY ALL
