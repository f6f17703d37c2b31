-- uses: log_messages, log_trades
SELECT log_partition, log_offset,
       CASE WHEN document IS NULL THEN 'unreadable'
            ELSE concat_ws(',',
                           CASE WHEN made_at IS NULL THEN 'timestamp' END,
                           CASE WHEN symbol IS NULL THEN 'symbol' END,
                           CASE WHEN side IS NULL THEN 'side' END,
                           CASE WHEN size IS NULL THEN 'size' END,
                           CASE WHEN price IS NULL THEN 'price' END) END AS reason,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM log_messages
JOIN trade_log USING (log_partition, log_offset)
ANTI JOIN log_trades USING (log_partition, log_offset)
