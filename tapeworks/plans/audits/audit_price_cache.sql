-- uses: cached_prices
SELECT cache_key, price, last_traded_hour,
       CASE WHEN NOT contains(cache_key, '_') THEN 'foreign_key'
            WHEN owner IS NULL THEN 'unknown_side'
            WHEN price IS NULL THEN 'unreadable'
            WHEN price <= 0 OR NOT isfinite(price) THEN 'unreal_price'
            WHEN last_traded_hour IS NULL THEN 'dormant'
            ELSE 'sound' END AS finding
FROM (
    SELECT *, nullif(regexp_replace(cache_key, '_(Buy|Sell)$', ''), cache_key) AS owner
    FROM cached_prices
)
LEFT JOIN (
    SELECT symbol, max(hour_start) AS last_traded_hour
    FROM hour_aggregates
    WHERE num_transactions > 0
      AND hour_start >= '2024-01-23 11:00:00+00' AND hour_start < '2024-01-30 11:00:00+00'
    GROUP BY symbol
) ON symbol = owner
