-- uses: fact_transactions, clean_transactions, account_velocity, rapid_state_changes, amount_outliers
WITH on_new_devices AS (
    SELECT transaction_id
    FROM clean_transactions
    WHERE account_id IS NOT NULL AND device_id != 'UNKNOWN'
    QUALIFY timestamp < min(timestamp) OVER (PARTITION BY account_id, device_id) + INTERVAL 24 HOUR
), judged AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month, fraud_flag, amount_ngn,
           transaction_id IN (SELECT transaction_id FROM account_velocity WHERE n_1h >= 5) AS velocity,
           transaction_id IN (SELECT transaction_id FROM rapid_state_changes) AS state_change,
           transaction_id IN (SELECT transaction_id FROM amount_outliers) AS amount,
           transaction_id IN (FROM on_new_devices) AS new_device
    FROM fact_transactions
), counted AS (
    SELECT *, velocity::INT + state_change::INT + amount::INT + new_device::INT AS fired,
           fired > 0 AS "any"
    FROM judged
)
SELECT rule, month,
       count(*) FILTER (alerted) AS alerts,
       count(*) FILTER (alerted AND fraud_flag) AS caught,
       count(*) FILTER (alerted AND NOT fraud_flag) AS false_alarms,
       count(*) FILTER (fraud_flag AND NOT alerted) AS missed,
       count(*) FILTER (alerted AND fraud_flag AND fired = 1) AS caught_alone,
       coalesce(sum(amount_ngn) FILTER (alerted AND fraud_flag), 0)::DECIMAL(24, 2) AS caught_ngn,
       caught / nullif(caught + false_alarms, 0) AS alert_precision,
       caught / nullif(caught + missed, 0) AS alert_recall
FROM counted UNPIVOT (alerted FOR rule IN (velocity, state_change, amount, new_device, "any"))
GROUP BY rule, month
