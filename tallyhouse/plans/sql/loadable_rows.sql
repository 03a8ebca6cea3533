-- Clean rows that fit the warehouse, with its types.
-- uses: first_copies
SELECT * EXCLUDE (broken_rules) REPLACE (
    try_cast(amount_ngn::VARCHAR AS DECIMAL(14, 2)) AS amount_ngn,
    try_cast(balance_before_ngn::VARCHAR AS DECIMAL(14, 2)) AS balance_before_ngn,
    try_cast(balance_after_ngn::VARCHAR AS DECIMAL(14, 2)) AS balance_after_ngn,
    is_weekend = 1 AS is_weekend,
    balance_integrity_ok = 1 AS balance_integrity_ok)
FROM first_copies
WHERE broken_rules = ''
