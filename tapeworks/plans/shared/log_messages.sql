-- uses: messages
SELECT place AS log_partition, step AS log_offset, document, made_at, symbol, side, size, price
FROM messages
WHERE source = 'log'
