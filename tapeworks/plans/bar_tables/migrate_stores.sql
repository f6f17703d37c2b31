-- uses: complete_trades, grains, cached_prices
WITH oversized_bars AS (
    SELECT grain AS store, symbol AS entry, time_bucket(length, made_at) AS bar_start,
           count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
    FROM complete_trades, grains
    GROUP BY ALL
    HAVING try_cast(num_transactions AS INTEGER) IS NULL OR try_cast(total_volume AS INTEGER) IS NULL
), stored_bars AS (
    SELECT 'minute' AS store, symbol AS entry, minute_start AS bar_start, num_transactions,
           total_volume
    FROM minute_aggregates
    UNION ALL
    SELECT 'hour', symbol, hour_start, num_transactions, total_volume FROM hour_aggregates
)
SELECT *, NULL::DOUBLE AS price, true AS oversized FROM oversized_bars
UNION ALL
SELECT *, NULL, false FROM stored_bars ANTI JOIN oversized_bars USING (store, entry, bar_start)
UNION ALL
SELECT 'price', cache_key, NULL, NULL, NULL, price, false FROM cached_prices
