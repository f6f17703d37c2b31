SELECT log_partition, log_offset + 1 AS first_missing,
       lead(log_offset) OVER in_order - 1 AS last_missing,
       last_missing - first_missing + 1 AS num_missing,
       logged_at AS before_at, lead(logged_at) OVER in_order AS after_at
FROM trade_log
WINDOW in_order AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY num_missing > 0
