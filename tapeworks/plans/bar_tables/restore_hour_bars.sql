WITH summed AS (
    SELECT symbol, time_bucket(INTERVAL 1 HOUR, minute_start) AS hour_start,
           sum(num_transactions) AS trades, sum(total_volume) AS volume,
           count(total_volume) = count(*) AS has_all_volumes
    FROM minute_aggregates
    GROUP BY ALL
), mended AS (
    SELECT summed.*, stored.num_transactions AS old_trades, stored.total_volume AS old_volume,
           stored.symbol IS NULL AS is_lost, greatest(trades, old_trades) AS new_trades,
           CASE WHEN old_trades < trades AND has_all_volumes THEN volume
                WHEN old_trades < trades THEN greatest(volume, old_volume)
                ELSE coalesce(old_volume, volume) END AS new_volume
    FROM summed LEFT JOIN hour_aggregates stored USING (symbol, hour_start)
)
SELECT symbol, hour_start, new_trades::BIGINT AS num_transactions,
       new_volume::BIGINT AS total_volume, old_trades::BIGINT AS stored_trades
FROM mended
WHERE hour_start + INTERVAL 59 MINUTE <= (SELECT max(minute_start) FROM minute_aggregates)
  AND (is_lost OR new_trades IS DISTINCT FROM old_trades OR new_volume IS DISTINCT FROM old_volume)
