SELECT * REPLACE (size::BIGINT AS size) FROM trades
WHERE symbol IN ('ETHUSD', 'ADAUSD', 'DOGEUSD', 'SOLUSD')
