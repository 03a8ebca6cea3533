-- uses: loadable_rows
SELECT row_number() OVER (ORDER BY min(source_row)) AS merchant_id, merchant_name, merchant_category_code
FROM loadable_rows
GROUP BY merchant_name, merchant_category_code
