SELECT symbol, minute_start + INTERVAL 1 MINUTE AS gap_start,
       lead(minute_start) OVER (PARTITION BY symbol ORDER BY minute_start) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS missing_minutes
FROM minute_aggregates
QUALIFY missing_minutes >= 60
