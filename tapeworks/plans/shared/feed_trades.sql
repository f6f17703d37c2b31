-- uses: feed_messages
SELECT * FROM feed_messages
WHERE COLUMNS(['made_at', 'symbol', 'side', 'size', 'price']) IS NOT NULL
