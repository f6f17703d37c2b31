-- uses: priced_trades
SELECT symbol, hour_start,
       ln(close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY hour_start)) AS move
FROM (
    SELECT symbol, time_bucket(INTERVAL 1 HOUR, made_at) AS hour_start,
           last(price ORDER BY made_at, seq) AS close_price
    FROM priced_trades
    GROUP BY ALL
)
QUALIFY move IS NOT NULL
