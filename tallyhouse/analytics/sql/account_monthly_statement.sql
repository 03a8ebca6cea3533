-- uses: loadable_rows
SELECT account_id, date_trunc('month', timestamp)::DATE AS month, count(*) AS n,
       first(balance_before_ngn ORDER BY timestamp, source_row) AS opening_ngn,
       last(balance_after_ngn ORDER BY timestamp, source_row) AS closing_ngn,
       sum(if(status != 'FAILED' AND transaction_type = 'CREDIT', amount_ngn, 0))::DECIMAL(24, 2) AS credit_ngn,
       sum(if(status != 'FAILED' AND transaction_type != 'CREDIT', amount_ngn, 0))::DECIMAL(24, 2) AS debit_ngn,
       (closing_ngn - opening_ngn - credit_ngn + debit_ngn)::DECIMAL(24, 2) AS unexplained_ngn
FROM loadable_rows
GROUP BY 1, 2
