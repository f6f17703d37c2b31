SELECT symbol, hour_start, num_transactions::BIGINT AS num_transactions
FROM hour_aggregates
WHERE hour_start >= '2024-01-30 04:00:00+00' AND hour_start < '2024-01-30 10:00:00+00'
