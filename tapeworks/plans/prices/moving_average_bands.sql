-- uses: priced_trades
SELECT *, avg(close_price) OVER twenty AS moving_mean,
       moving_mean + 2 * stddev_pop(close_price) OVER twenty AS upper_band,
       moving_mean - 2 * stddev_pop(close_price) OVER twenty AS lower_band
FROM (
    SELECT symbol, time_bucket(INTERVAL 1 MINUTE, made_at) AS minute_start,
           last(price ORDER BY made_at, seq) AS close_price
    FROM priced_trades
    GROUP BY ALL
)
WINDOW twenty AS (PARTITION BY symbol ORDER BY minute_start ROWS 19 PRECEDING)
QUALIFY count(*) OVER twenty = 20
