-- uses: log_trades
SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS hour_start, log_partition,
       count(*) AS num_records, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (made_at IS NULL) AS num_invalid,
       count(*) FILTER (logged_at > made_at + INTERVAL 1 MINUTE) AS num_late,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS record_share
FROM trade_log LEFT JOIN log_trades USING (log_partition, log_offset)
GROUP BY hour_start, log_partition
