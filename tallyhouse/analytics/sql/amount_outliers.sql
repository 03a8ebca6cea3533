-- uses: loadable_rows
WITH payments AS (
    SELECT transaction_id, account_id, amount_ngn FROM loadable_rows WHERE transaction_type != 'CREDIT'
), medians AS (
    SELECT account_id, list_sort(list(amount_ngn))[(count(*) + 1) // 2] AS median_ngn
    FROM payments
    GROUP BY account_id
    HAVING count(*) >= 10
), deviations AS (
    SELECT account_id, median_ngn,
           list_sort(list(abs(amount_ngn - median_ngn)))[(count(*) + 1) // 2]::DECIMAL(14, 2) AS deviation_ngn
    FROM payments JOIN medians USING (account_id)
    GROUP BY account_id, median_ngn
)
SELECT * FROM payments JOIN deviations USING (account_id) WHERE amount_ngn > median_ngn + 10 * deviation_ngn
