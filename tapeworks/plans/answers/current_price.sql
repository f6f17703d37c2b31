-- uses: cached_prices
SELECT symbol,
       (SELECT price FROM cached_prices WHERE cache_key = symbol || '_Buy') AS buy_price,
       (SELECT price FROM cached_prices WHERE cache_key = symbol || '_Sell') AS sell_price
FROM unnest(['ETHUSD', 'ADAUSD', 'DOGEUSD', 'SOLUSD', 'NOSUCHUSD']) asked(symbol)
