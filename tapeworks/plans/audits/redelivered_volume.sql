-- uses: log_trades
SELECT symbol, time_bucket(INTERVAL 1 HOUR, made_at) AS hour_start,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume,
       count(*) FILTER (is_resent) AS resent_trades,
       (sum(size) FILTER (is_resent))::BIGINT AS resent_volume
FROM (
    SELECT *, logged_at > min(logged_at) OVER same_trade AS is_resent
    FROM log_trades JOIN trade_log USING (log_partition, log_offset)
    WINDOW same_trade AS (PARTITION BY made_at, symbol, side, size, price)
)
GROUP BY symbol, hour_start
HAVING bool_or(is_resent)
