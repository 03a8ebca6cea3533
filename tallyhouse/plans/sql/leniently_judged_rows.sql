-- The rows of both extracts. A missing amount is a fault only if the extract has a non-positive one.
SELECT * EXCLUDE (keyed, missing),
       CASE WHEN NOT keyed THEN 'missing_key'
            WHEN amount_ngn <= 0 THEN 'non_positive_amount'
            WHEN missing AND bool_or(keyed AND amount_ngn <= 0) OVER (PARTITION BY source_table)
            THEN 'missing_amount' END AS fault
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                     AND timestamp NOT LIKE '0000%'
                THEN try_cast(timestamp AS TIMESTAMP) END AS parsed,
           transaction_id IS NOT NULL AND parsed IS NOT NULL AS keyed,
           amount_ngn IS NULL OR isnan(amount_ngn) AS missing
    FROM (SELECT 'raw_transactions' AS source_table, * FROM raw_transactions
          UNION ALL SELECT 'vetted_transactions', * FROM vetted_transactions)
)
