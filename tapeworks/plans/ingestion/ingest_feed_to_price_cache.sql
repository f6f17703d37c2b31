-- uses: feed_messages, cached_prices
WITH fed AS (
    SELECT symbol || '_' || side AS cache_key, last(price ORDER BY frame_seq, pos) AS price
    FROM feed_messages
    WHERE symbol IN ('ETHUSD', 'ADAUSD', 'DOGEUSD', 'SOLUSD')
      AND side IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT *, true AS updated FROM fed
UNION ALL
SELECT *, false FROM cached_prices ANTI JOIN fed USING (cache_key)
