-- uses: priced_trades
WITH levels AS (
    SELECT symbol, made_at::DATE AS trade_date, price, sum(size)::BIGINT AS volume
    FROM priced_trades
    GROUP BY ALL
), stacked AS (
    SELECT *, sum(volume) OVER (PARTITION BY symbol, trade_date ORDER BY price) AS at_or_below,
           sum(volume) OVER (PARTITION BY symbol, trade_date) AS whole
    FROM levels
)
SELECT symbol, trade_date, count(*) AS num_levels, sum(volume)::BIGINT AS total_volume,
       first(price ORDER BY volume DESC, price) AS busiest_price, max(volume) AS busiest_volume,
       min(price) FILTER (100 * at_or_below >= 15 * whole) AS band_low,
       min(price) FILTER (100 * at_or_below >= 50 * whole) AS median_price,
       min(price) FILTER (100 * at_or_below >= 85 * whole) AS band_high
FROM stacked
GROUP BY ALL
