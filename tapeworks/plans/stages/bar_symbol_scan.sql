SELECT symbol, minute_start,
       num_transactions::BIGINT AS num_transactions, total_volume::BIGINT AS total_volume
FROM minute_aggregates
WHERE symbol IN ('ETHUSD', 'ADAUSD', 'DOGEUSD', 'SOLUSD')
  AND minute_start >= '2024-01-27 12:00:00+00' AND minute_start < '2024-01-30 12:00:00+00'
