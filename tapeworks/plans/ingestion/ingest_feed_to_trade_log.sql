-- uses: feed_messages
SELECT * EXCLUDE (match_id) FROM feed_messages
WHERE symbol IN ('ETHUSD', 'ADAUSD', 'DOGEUSD', 'SOLUSD')
