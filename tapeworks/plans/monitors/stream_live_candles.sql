-- uses: log_trades
SELECT symbol, time_bucket(INTERVAL 1 HOUR, made_at) AS hour_start,
       first(price ORDER BY made_at, log_partition, log_offset) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY made_at, log_partition, log_offset) AS close_price,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume,
       sum(price * size) / sum(size) AS vwap
FROM log_trades
WHERE size > 0 AND price > 0 AND isfinite(price)
GROUP BY ALL
