-- uses: clean_transactions
SELECT merchant_name,
       count(DISTINCT account_id) FILTER (timestamp < fraud_start AND timestamp >= fraud_start - INTERVAL 720 HOUR)
           AS exposed,
       count(DISTINCT account_id) AS accounts, exposed / accounts AS exposed_share
FROM (
    SELECT *, min(timestamp) FILTER (fraud_flag) OVER (PARTITION BY account_id) AS fraud_start
    FROM clean_transactions
    WHERE account_id IS NOT NULL
)
WHERE merchant_name != 'UNKNOWN'
GROUP BY merchant_name
HAVING exposed > 0
