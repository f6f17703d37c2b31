-- uses: feed_trades
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, made_at) AS minute_start,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
FROM (
    SELECT DISTINCT * EXCLUDE (frame_seq, pos) FROM feed_trades WHERE match_id IS NOT NULL
    UNION ALL
    SELECT * EXCLUDE (frame_seq, pos) FROM feed_trades WHERE match_id IS NULL
)
WHERE minute_start + INTERVAL 2 MINUTE <= (SELECT max(made_at) FROM feed_trades)
GROUP BY ALL
