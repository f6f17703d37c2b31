SELECT symbol, minute_start,
       count(*) OVER last_hour AS num_bars,
       coalesce(sum(num_transactions) OVER last_hour, 0)::BIGINT AS rolling_trades,
       coalesce(sum(total_volume) OVER last_hour, 0)::BIGINT AS rolling_volume
FROM minute_aggregates
WINDOW last_hour AS (PARTITION BY symbol ORDER BY epoch(minute_start)
                     RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW)
