-- uses: mended_messages
SELECT place AS log_partition, step AS log_offset, made_at, symbol, side, size, price
FROM mended_messages
WHERE source = 'log'
