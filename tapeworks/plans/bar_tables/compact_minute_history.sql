SELECT symbol, minute_start AS bar_start, 1 AS bar_minutes,
       num_transactions::BIGINT AS num_transactions, total_volume::BIGINT AS total_volume
FROM minute_aggregates
WHERE minute_start >= TIMESTAMPTZ '2024-01-23 00:00:00+00'
UNION ALL
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, minute_start), 15,
       coalesce(sum(num_transactions), 0)::BIGINT, coalesce(sum(total_volume), 0)::BIGINT
FROM minute_aggregates
WHERE minute_start < TIMESTAMPTZ '2024-01-23 00:00:00+00'
GROUP BY ALL
