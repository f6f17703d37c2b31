-- uses: log_messages
SELECT * EXCLUDE (document) FROM log_messages
WHERE COLUMNS(['made_at', 'symbol', 'side', 'size', 'price']) IS NOT NULL
