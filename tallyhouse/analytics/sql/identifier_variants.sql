-- uses: clean_transactions
SELECT column_name, spelling, count(*) AS n,
       first(spelling) OVER (
           PARTITION BY column_name,
               upper(regexp_replace(spelling, '^[\pZ\x09-\x0D\x1C-\x1F\x85]+|[\pZ\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'))
           ORDER BY n DESC, spelling) AS usual_spelling
FROM clean_transactions UNPIVOT (spelling FOR column_name IN (account_id, customer_id, device_id))
GROUP BY column_name, spelling
QUALIFY spelling != usual_spelling
