-- uses: clean_transactions
WITH counts AS (
    SELECT column_name, date_trunc('month', timestamp)::DATE AS month, value, count(*) AS n
    FROM clean_transactions UNPIVOT (value FOR column_name IN (transaction_type, channel, status, location_state))
    GROUP BY ALL
), paired AS (
    SELECT column_name, month, coalesce(later.n, 0) AS n_now, coalesce(earlier.n, 0) AS n_before
    FROM counts later
    FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM counts) earlier
    USING (column_name, month, value)
), shares AS (
    SELECT *, (n_now + 0.5) / sum(n_now + 0.5) OVER w AS p, (n_before + 0.5) / sum(n_before + 0.5) OVER w AS q
    FROM paired
    WINDOW w AS (PARTITION BY column_name, month)
    QUALIFY sum(n_now) OVER w > 0 AND sum(n_before) OVER w > 0
)
SELECT column_name, month, sum((p - q) * ln(p / q)) AS drift, count(*) FILTER (n_before = 0) AS new_values
FROM shares
GROUP BY column_name, month
