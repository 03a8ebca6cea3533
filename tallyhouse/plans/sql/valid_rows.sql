-- Every valid copy from the extract and the feed, cleaned, with the warehouse rules it breaks.
-- uses: judged_rows
WITH padded AS (
    SELECT *, (SELECT string_agg(chr(code::INT), '') FROM range(1, 16384) t(code)
               WHERE regexp_full_match(chr(code::INT), '[\pZ\x09-\x0D\x1C-\x1F\x85]')) AS padding
    FROM judged_rows
    WHERE fault IS NULL
), normalised AS (
    SELECT * EXCLUDE (parsed, fault, padding) REPLACE (
        parsed AS timestamp,
        coalesce(upper(trim(transaction_type, padding)), 'UNKNOWN') AS transaction_type,
        coalesce(upper(trim(channel, padding)), 'UNKNOWN') AS channel,
        coalesce(upper(trim(status, padding)), 'UNKNOWN') AS status,
        coalesce(upper(trim(location_state, padding)), 'UNKNOWN') AS location_state,
        coalesce(nullif(upper(trim(merchant_category_code, padding)), ''), 'UNKNOWN')
            AS merchant_category_code,
        if(trim(merchant_name, padding) = '', 'UNKNOWN', merchant_name) AS merchant_name,
        if(trim(device_id, padding) = '', 'UNKNOWN', device_id) AS device_id)
    FROM padded
)
SELECT * EXCLUDE (expected),
       timestamp::DATE AS transaction_date,
       year(timestamp)::INT AS tx_year,
       quarter(timestamp)::INT AS tx_quarter,
       month(timestamp)::INT AS tx_month,
       hour(timestamp)::INT AS tx_hour,
       (isodow(timestamp) - 1)::INT AS day_of_week,
       (isodow(timestamp) >= 6)::INT AS is_weekend,
       CASE WHEN isnan(expected) OR isnan(balance_after_ngn) THEN 0
            WHEN balance_after_ngn = expected THEN 1
            WHEN isinf(expected) THEN 0
            WHEN abs(balance_after_ngn - expected) <= 1 + 1e-9 * abs(expected) THEN 1
            ELSE 0 END AS balance_integrity_ok,
       concat_ws(',',
           if(length(account_id) > 30, 'length:account_id', NULL),
           if(length(channel) > 10, 'length:channel', NULL),
           if(length(customer_id) > 30, 'length:customer_id', NULL),
           if(length(device_id) > 50, 'length:device_id', NULL),
           if(length(location_lga) > 50, 'length:location_lga', NULL),
           if(length(location_state) > 50, 'length:location_state', NULL),
           if(length(merchant_category_code) > 10, 'length:merchant_category_code', NULL),
           if(length(merchant_name) > 100, 'length:merchant_name', NULL),
           if(length(status) > 10, 'length:status', NULL),
           if(length(transaction_id) > 50, 'length:transaction_id', NULL),
           if(length(transaction_type) > 10, 'length:transaction_type', NULL),
           if(account_id IS NULL, 'null:account_id', NULL),
           if(customer_id IS NULL, 'null:customer_id', NULL),
           if(NOT isnan(amount_ngn) AND try_cast(amount_ngn::VARCHAR AS DECIMAL(14, 2)) IS NULL,
              'range:amount_ngn', NULL),
           if(NOT isnan(balance_after_ngn) AND try_cast(balance_after_ngn::VARCHAR AS DECIMAL(14, 2)) IS NULL,
              'range:balance_after_ngn', NULL),
           if(NOT isnan(balance_before_ngn) AND try_cast(balance_before_ngn::VARCHAR AS DECIMAL(14, 2)) IS NULL,
              'range:balance_before_ngn', NULL)) AS broken_rules
FROM (SELECT *, balance_before_ngn + if(transaction_type = 'CREDIT', 1, -1) * amount_ngn AS expected
      FROM normalised)
