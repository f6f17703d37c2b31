-- uses: calls
SELECT request_id, c.symbol, n_minutes, coalesce(sum(num_transactions), 0)::BIGINT AS num_trades
FROM calls c
LEFT JOIN minute_aggregates b
  ON b.symbol = c.symbol
 AND epoch(minute_start) >= epoch(m) - 60 * (n_minutes + 1)
 AND epoch(minute_start) < epoch(m) - 60
WHERE endpoint = '/trades/last_n_minutes' AND c.symbol IS NOT NULL AND n_minutes IS NOT NULL
GROUP BY ALL
