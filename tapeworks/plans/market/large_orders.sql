-- uses: priced_trades
WITH taker_orders AS (
    SELECT symbol, made_at, side, sum(size)::BIGINT AS order_size, count(*) AS num_fills,
           count(DISTINCT price) AS num_prices, sum(price * size) / sum(size) AS vwap
    FROM priced_trades
    GROUP BY ALL
), thresholds AS (
    SELECT symbol,
           list(order_size ORDER BY order_size)[(99 * count(*) + 99) // 100] AS size_threshold
    FROM taker_orders
    GROUP BY symbol
)
SELECT symbol, made_at, side, order_size, size_threshold, num_fills, num_prices, vwap
FROM taker_orders JOIN thresholds USING (symbol)
WHERE order_size >= size_threshold
