-- uses: closed_log_bars
WITH stored AS (
    SELECT 'minute' AS grain, symbol, minute_start AS bar_start, num_transactions, total_volume
    FROM minute_aggregates
    UNION ALL
    SELECT 'hour', symbol, hour_start, num_transactions, total_volume FROM hour_aggregates
)
SELECT * FROM closed_log_bars
UNION ALL
SELECT * FROM stored ANTI JOIN closed_log_bars USING (grain, symbol, bar_start)
