SELECT symbol, coalesce(sum(total_volume), 0)::BIGINT AS total_volume
FROM minute_aggregates
GROUP BY symbol
