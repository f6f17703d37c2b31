SELECT symbol, hour_start,
       num_transactions::BIGINT AS num_transactions, total_volume::BIGINT AS total_volume
FROM hour_aggregates
WHERE hour_start >= '2024-01-27 12:00:00+00' AND hour_start < '2024-01-30 12:00:00+00'
