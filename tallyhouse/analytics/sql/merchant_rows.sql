-- Successful transactions between a known account and a known merchant.
-- uses: clean_transactions
SELECT * FROM clean_transactions WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND merchant_name != 'UNKNOWN'
