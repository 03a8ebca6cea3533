-- uses: stream_clean AS clean_transactions, report_suite
SELECT * FROM report_suite
