-- Extract and feed rows side by side, with the parsed time and the first fault, if any.
SELECT *,
       CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                 AND timestamp NOT LIKE '0000%'
            THEN try_cast(timestamp AS TIMESTAMP) END AS parsed,
       CASE WHEN transaction_id IS NULL THEN 'null_id'
            WHEN parsed IS NULL THEN 'bad_timestamp'
            WHEN amount_ngn IS NULL OR isnan(amount_ngn) THEN 'missing_amount'
            WHEN amount_ngn <= 0 THEN 'non_positive_amount' END AS fault
FROM (SELECT * FROM raw_transactions UNION ALL BY NAME SELECT DISTINCT * FROM transaction_feed)
