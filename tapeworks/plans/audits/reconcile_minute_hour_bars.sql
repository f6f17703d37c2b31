WITH minutes AS (
    SELECT symbol, time_bucket(INTERVAL 1 HOUR, minute_start) AS hour_start,
           coalesce(sum(num_transactions), 0)::BIGINT AS minute_trades,
           coalesce(sum(total_volume), 0)::BIGINT AS minute_volume
    FROM minute_aggregates
    GROUP BY ALL
), hours AS (
    SELECT symbol, hour_start, coalesce(num_transactions, 0)::BIGINT AS hour_trades,
           coalesce(total_volume, 0)::BIGINT AS hour_volume
    FROM hour_aggregates
)
SELECT symbol, hour_start,
       CASE WHEN hours.symbol IS NULL THEN 'hour_missing'
            WHEN minutes.symbol IS NULL THEN 'minutes_missing'
            ELSE 'differs' END AS status,
       minute_trades, minute_volume, hour_trades, hour_volume
FROM minutes FULL JOIN hours USING (symbol, hour_start)
WHERE minute_trades IS DISTINCT FROM hour_trades OR minute_volume IS DISTINCT FROM hour_volume
