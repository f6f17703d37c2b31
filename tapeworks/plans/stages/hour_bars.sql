-- uses: complete_trades
SELECT symbol, time_bucket(INTERVAL 1 HOUR, made_at) AS hour_start,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
FROM complete_trades
GROUP BY ALL
