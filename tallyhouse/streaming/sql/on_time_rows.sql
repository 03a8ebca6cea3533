-- uses: stream_clean
SELECT * FROM stream_clean WHERE received_at BETWEEN timestamp - INTERVAL 24 HOUR AND timestamp + INTERVAL 24 HOUR
