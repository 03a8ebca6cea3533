-- uses: accepted_messages
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS versions
FROM accepted_messages
QUALIFY feed_row = max(feed_row) OVER (PARTITION BY transaction_id)
