-- uses: priced_trades
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, made_at) AS minute_start,
       first(price ORDER BY made_at, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY made_at, seq) AS close_price,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume,
       sum(price * size) / sum(size) AS vwap
FROM priced_trades
GROUP BY ALL
