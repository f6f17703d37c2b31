-- uses: priced_trades
SELECT *, (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance,
       (sum(buy_volume - sell_volume) OVER (PARTITION BY symbol ORDER BY hour_start))::BIGINT
           AS running_net
FROM (
    SELECT symbol, time_bucket(INTERVAL 1 HOUR, made_at) AS hour_start,
           sum(if(side = 'Buy', size, 0))::BIGINT AS buy_volume,
           sum(if(side = 'Sell', size, 0))::BIGINT AS sell_volume,
           sum(if(side IN ('Buy', 'Sell'), 0, size))::BIGINT AS other_volume
    FROM priced_trades
    GROUP BY ALL
)
