-- uses: log_trades, grains
WITH delivered AS (
    SELECT t.*, logged_at < TIMESTAMPTZ '2024-01-29 00:00:00+00' AS in_first_run
    FROM log_trades t JOIN trade_log USING (log_partition, log_offset)
)
SELECT grain, symbol, time_bucket(length, made_at) AS bar_start,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
FROM delivered
JOIN grains ON time_bucket(length, made_at) + 2 * length <= (SELECT max(made_at) FROM delivered)
WHERE in_first_run OR (
    time_bucket(length, made_at) + 2 * length
        <= (SELECT max(made_at) FROM delivered WHERE in_first_run)
) IS NOT TRUE
GROUP BY ALL
