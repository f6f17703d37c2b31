-- uses: cached_prices
SELECT * FROM cached_prices
WHERE regexp_full_match(cache_key, '(ETHUSD|ADAUSD|DOGEUSD|SOLUSD)_(Buy|Sell)')
