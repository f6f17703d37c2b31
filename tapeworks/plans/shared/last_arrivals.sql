SELECT symbol, side, symbol || '_' || side AS cache_key, price, seq
FROM trades
WHERE symbol IS NOT NULL AND side IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, side ORDER BY seq DESC) = 1
