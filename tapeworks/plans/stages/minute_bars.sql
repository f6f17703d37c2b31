-- uses: complete_trades
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, made_at) AS minute_start,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
FROM complete_trades
GROUP BY ALL
