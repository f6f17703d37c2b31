WITH ranked AS (
    SELECT hour_start, symbol, coalesce(total_volume, 0)::BIGINT AS volume,
           (row_number() OVER (PARTITION BY hour_start ORDER BY volume DESC, symbol))::INTEGER
               AS place,
           (sum(volume) OVER (PARTITION BY hour_start))::BIGINT AS market_volume
    FROM hour_aggregates
)
SELECT r.hour_start, r.place AS volume_rank, r.symbol, r.volume AS total_volume, r.market_volume,
       earlier.place AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier
  ON earlier.symbol = r.symbol AND earlier.hour_start = r.hour_start - INTERVAL 1 HOUR
WHERE r.place <= 10
