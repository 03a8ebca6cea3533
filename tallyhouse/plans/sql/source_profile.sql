WITH cells AS (
    SELECT *, column_name NOT LIKE '%_ngn' AND column_name != 'fraud_flag' AS is_text
    FROM (SELECT source_row, COLUMNS(* EXCLUDE (source_row, one))::VARCHAR
          FROM (SELECT 1 AS one) LEFT JOIN raw_transactions ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
), present AS (
    SELECT *, CASE WHEN is_text THEN cell WHEN cell = '-0.0' THEN '0.0'
                   WHEN cell NOT LIKE '%nan' THEN cell END AS value
    FROM cells
)
SELECT column_name, count(source_row) AS n_rows, count(source_row) - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct,
       if(is_text, count(*) FILTER (regexp_full_match(value, '[\pZ\x09-\x0D\x1C-\x1F\x85]*')), NULL) AS n_blank,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM present
GROUP BY column_name, is_text
