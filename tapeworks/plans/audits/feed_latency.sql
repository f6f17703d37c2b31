WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS num_trades,
           count(*) FILTER (latency < 0) AS num_early,
           count(*) FILTER (latency > 60000000) AS num_late,
           list(latency ORDER BY latency) AS latencies
    FROM (SELECT *, epoch_us(received_at) - epoch_us(made_at) AS latency FROM trades)
    WHERE made_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (latencies),
       latencies[(50 * num_trades + 99) // 100] AS p50_us,
       latencies[(99 * num_trades + 99) // 100] AS p99_us,
       latencies[num_trades] AS max_us
FROM hours
