-- uses: cached_prices
SELECT symbol, buys.price AS buy_price, sells.price AS sell_price
FROM (
    SELECT left(cache_key, -4) AS symbol, price FROM cached_prices WHERE suffix(cache_key, '_Buy')
) buys
FULL JOIN (
    SELECT left(cache_key, -5) AS symbol, price FROM cached_prices WHERE suffix(cache_key, '_Sell')
) sells USING (symbol)
