SELECT symbol, hour_start,
       num_transactions::BIGINT AS num_transactions, total_volume::BIGINT AS total_volume
FROM hour_aggregates
WHERE hour_start >= '2024-01-29 23:00:00+00' AND hour_start < '2024-01-30 11:00:00+00'
