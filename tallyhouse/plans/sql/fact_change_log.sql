-- uses: feed_latest_versions, fact_upsert
WITH compared AS (
    SELECT transaction_id, feed_row, was.transaction_id IS NULL AS is_new,
           concat_ws(',',
               if(f.account_id IS DISTINCT FROM was.account_id, 'account_id', NULL),
               if(f.amount_ngn IS DISTINCT FROM was.amount_ngn, 'amount_ngn', NULL),
               if(f.balance_after_ngn IS DISTINCT FROM was.balance_after_ngn, 'balance_after_ngn', NULL),
               if(f.balance_before_ngn IS DISTINCT FROM was.balance_before_ngn, 'balance_before_ngn', NULL),
               if(f.channel IS DISTINCT FROM was.channel, 'channel', NULL),
               if(f.device_id IS DISTINCT FROM was.device_id, 'device_id', NULL),
               if(f.fraud_flag IS DISTINCT FROM was.fraud_flag, 'fraud_flag', NULL),
               if(f.status IS DISTINCT FROM was.status, 'status', NULL),
               if(f.timestamp IS DISTINCT FROM was.timestamp, 'timestamp', NULL),
               if(f.transaction_type IS DISTINCT FROM was.transaction_type, 'transaction_type', NULL)) AS differing,
           (f.amount_ngn - coalesce(was.amount_ngn, 0))::DECIMAL(24, 2) AS amount_change_ngn
    FROM feed_latest_versions
    JOIN fact_upsert f USING (transaction_id)
    LEFT JOIN stored_facts was USING (transaction_id)
)
SELECT transaction_id, feed_row,
       CASE WHEN is_new THEN 'insert' WHEN differing != '' THEN 'update' ELSE 'none' END AS action,
       if(is_new, '', differing) AS changed_columns, amount_change_ngn
FROM compared
