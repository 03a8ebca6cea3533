-- uses: on_time_rows
WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY account_id ORDER BY timestamp) + INTERVAL 30 MINUTE
              AS after_pause
    FROM on_time_rows
    WHERE account_id IS NOT NULL
)
SELECT account_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS n,
       sum(amount_ngn) AS total_ngn, count(*) FILTER (fraud_flag) AS frauds
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY timestamp) AS pauses FROM marked)
GROUP BY account_id, pauses
