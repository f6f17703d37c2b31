SELECT symbol, coalesce(sum(num_transactions), 0)::BIGINT AS num_trades
FROM minute_aggregates
GROUP BY symbol
