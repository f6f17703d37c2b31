-- uses: log_messages
SELECT log_partition, log_offset, logged_at, made_at, symbol, side, size, price
FROM log_messages JOIN trade_log USING (log_partition, log_offset)
