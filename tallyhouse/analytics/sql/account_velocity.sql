-- uses: loadable_rows
SELECT t.transaction_id, t.account_id,
       count(*) FILTER (e.timestamp > t.timestamp - INTERVAL 1 HOUR) AS n_1h, count(*) AS n_24h,
       sum(e.amount_ngn)::DECIMAL(24, 2) AS total_24h_ngn, max(e.amount_ngn) AS max_24h_ngn,
       count(DISTINCT e.channel) AS channels_24h
FROM loadable_rows t
JOIN loadable_rows e
  ON e.account_id = t.account_id AND e.timestamp > t.timestamp - INTERVAL 24 HOUR AND e.timestamp <= t.timestamp
GROUP BY t.transaction_id, t.account_id
