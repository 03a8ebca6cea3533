-- uses: clean_transactions
WITH failed AS (
    SELECT *, balance_before_ngn AS opening, balance_after_ngn AS closing,
           if(transaction_type = 'CREDIT', amount_ngn, -amount_ngn) AS change
    FROM clean_transactions
    WHERE balance_integrity_ok = 0
)
SELECT CASE WHEN (isfinite(opening) AND isfinite(closing) AND isfinite(change)) IS NOT TRUE THEN 'missing_balance'
            WHEN abs(closing - opening) <= 1 + 1e-9 * abs(opening) THEN 'not_posted'
            WHEN abs(closing - (opening - change)) <= 1 + 1e-9 * abs(opening - change) THEN 'wrong_sign'
            WHEN abs(closing - (opening + 2 * change)) <= 1 + 1e-9 * abs(opening + 2 * change) THEN 'posted_twice'
            ELSE 'other' END AS cause,
       status, channel, count(*) AS n, sum(amount_ngn) AS total_ngn
FROM failed
GROUP BY ALL
