-- uses: load_quarantine, clean_transactions
WITH rules(rule) AS (
    VALUES ('null:account_id'), ('null:customer_id'), ('length:transaction_id'), ('length:account_id'),
           ('length:customer_id'), ('length:transaction_type'), ('length:channel'), ('length:status'),
           ('length:merchant_name'), ('length:merchant_category_code'), ('length:location_lga'),
           ('length:location_state'), ('length:device_id'), ('range:amount_ngn'),
           ('range:balance_before_ngn'), ('range:balance_after_ngn')
)
SELECT rule,
       (SELECT count(*) FROM load_quarantine WHERE list_contains(string_split(broken_rules, ','), rule))
           AS violations,
       NOT EXISTS (FROM load_quarantine) AS loaded,
       if(EXISTS (FROM load_quarantine),
          (SELECT count(*) FROM stored_facts), (SELECT count(*) FROM clean_transactions)) AS fact_rows
FROM rules
