-- uses: feed_trades
SELECT *, if(match_id IS NULL, 1, count(*) OVER (PARTITION BY match_id)) AS num_copies
FROM feed_trades
QUALIFY match_id IS NULL OR row_number() OVER (PARTITION BY match_id ORDER BY frame_seq, pos) = 1
