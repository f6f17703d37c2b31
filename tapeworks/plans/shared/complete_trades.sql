SELECT * REPLACE (size::BIGINT AS size) FROM trades
WHERE COLUMNS(['made_at', 'symbol', 'side', 'size', 'price']) IS NOT NULL
