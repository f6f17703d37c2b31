-- uses: complete_trades
WITH rebuilt AS (
    SELECT symbol, time_bucket(INTERVAL 1 HOUR, made_at) AS hour_start,
           count(*) AS trades, sum(size)::BIGINT AS volume
    FROM complete_trades
    GROUP BY ALL
)
SELECT symbol, hour_start,
       coalesce(r.trades, num_transactions) AS num_transactions,
       coalesce(r.volume, total_volume) AS total_volume,
       CASE WHEN r.symbol IS NULL THEN 'kept'
            WHEN s.symbol IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM hour_aggregates s FULL JOIN rebuilt r USING (symbol, hour_start)
