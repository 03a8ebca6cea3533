-- uses: dim_customer, dim_account, dim_merchant, dim_location, fact_transactions
SELECT tbl, cnt
FROM (
    SELECT (SELECT count(*) FROM dim_customer) AS dim_customer,
           (SELECT count(*) FROM dim_account) AS dim_account,
           (SELECT count(*) FROM dim_merchant) AS dim_merchant,
           (SELECT count(*) FROM dim_location) AS dim_location,
           (SELECT count(*) FROM fact_transactions) AS fact_transactions
) UNPIVOT (cnt FOR tbl IN (COLUMNS(*)))
