-- uses: priced_trades
SELECT seq, symbol, made_at, price, list_sort(around)[(len(around) + 1) // 2] AS median_price,
       price / median_price AS price_ratio
FROM (
    SELECT *, list(price) OVER (PARTITION BY symbol ORDER BY made_at, seq
                                ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS around
    FROM priced_trades
)
WHERE len(around) >= 5 AND (price_ratio > 1.1 OR price_ratio < 0.9)
