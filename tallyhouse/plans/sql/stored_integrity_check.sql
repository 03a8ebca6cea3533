WITH flags AS (
    SELECT 'stored_customers' AS tbl,
           customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) > 1 AS primary_key,
           length(customer_id) > 30 AS length
    FROM stored_customers
    UNION ALL BY NAME
    SELECT 'stored_accounts' AS tbl,
           account_id IS NULL OR count(*) OVER (PARTITION BY account_id) > 1 AS primary_key,
           length(account_id) > 30 OR length(customer_id) > 30 AS length,
           customer_id IS NOT NULL AND customer_id NOT IN (FROM stored_customers) AS "reference:customer_id"
    FROM stored_accounts
    UNION ALL BY NAME
    SELECT 'stored_merchants' AS tbl,
           merchant_id IS NULL OR count(*) OVER (PARTITION BY merchant_id) > 1 AS primary_key,
           length(merchant_name) > 100 OR length(merchant_category_code) > 10 AS length,
           count(*) OVER (PARTITION BY merchant_name, merchant_category_code) > 1 AS unique_pair
    FROM stored_merchants
    UNION ALL BY NAME
    SELECT 'stored_locations' AS tbl,
           location_id IS NULL OR count(*) OVER (PARTITION BY location_id) > 1 AS primary_key,
           length(location_lga) > 50 OR length(location_state) > 50 AS length,
           count(*) OVER (PARTITION BY location_lga, location_state) > 1 AS unique_pair
    FROM stored_locations
    UNION ALL BY NAME
    SELECT 'stored_facts' AS tbl,
           transaction_id IS NULL OR count(*) OVER (PARTITION BY transaction_id) > 1 AS primary_key,
           length(transaction_id) > 50 OR length(account_id) > 30 OR length(transaction_type) > 10
               OR length(channel) > 10 OR length(status) > 10 OR length(device_id) > 50 AS length,
           account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM stored_accounts)
               AS "reference:account_id",
           merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM stored_merchants)
               AS "reference:merchant_id",
           location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM stored_locations)
               AS "reference:location_id"
    FROM stored_facts
), rules AS (
    SELECT tbl, unnest(['primary_key', 'length'] || own_rules) AS rule
    FROM (VALUES ('stored_customers', []),
                 ('stored_accounts', ['reference:customer_id']),
                 ('stored_merchants', ['unique_pair']),
                 ('stored_locations', ['unique_pair']),
                 ('stored_facts', ['reference:account_id', 'reference:merchant_id', 'reference:location_id'])
         ) t(tbl, own_rules)
)
SELECT tbl, rule, count(*) FILTER (broken) AS violations
FROM rules
LEFT JOIN (FROM flags UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (tbl))))) USING (tbl, rule)
GROUP BY tbl, rule
