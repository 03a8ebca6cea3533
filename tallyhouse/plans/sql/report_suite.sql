-- uses: report_summary, report_type_mix, report_status_mix, report_channel_mix
-- uses: report_fraud_by_channel, report_top_fraud_states, report_top_merchants, report_balance_integrity
SELECT report, position, label, n, total_ngn, mean_ngn, fraud_rate, period_start, period_end
FROM (
    SELECT 'report_summary' AS report, 1 AS position, n_rows AS n, * FROM report_summary
    UNION ALL BY NAME
    SELECT 'report_type_mix' AS report, transaction_type AS label, * FROM report_type_mix
    UNION ALL BY NAME
    SELECT 'report_status_mix' AS report, status AS label, * FROM report_status_mix
    UNION ALL BY NAME
    SELECT 'report_channel_mix' AS report, channel AS label, * FROM report_channel_mix
    UNION ALL BY NAME
    SELECT 'report_fraud_by_channel' AS report, channel AS label, * FROM report_fraud_by_channel
    UNION ALL BY NAME
    SELECT 'report_top_fraud_states' AS report, location_state AS label, * FROM report_top_fraud_states
    UNION ALL BY NAME
    SELECT 'report_top_merchants' AS report, merchant_name AS label, * FROM report_top_merchants
    UNION ALL BY NAME
    SELECT 'report_balance_integrity' AS report, balance_integrity_ok::VARCHAR AS label, *
    FROM report_balance_integrity
)
