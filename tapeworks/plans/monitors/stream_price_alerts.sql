SELECT seq, symbol, side, price,
       lag(price) OVER (PARTITION BY symbol, side ORDER BY seq) AS previous_price,
       price / previous_price AS price_ratio
FROM trades
WHERE symbol IS NOT NULL AND side IS NOT NULL AND price > 0 AND isfinite(price)
QUALIFY price_ratio > 1.01 OR price_ratio < 0.99
