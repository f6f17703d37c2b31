-- uses: log_trades
SELECT symbol, made_at AS last_trade_at, made_at + INTERVAL 60 MINUTE AS stale_at,
       lead(made_at) OVER (PARTITION BY symbol ORDER BY made_at) AS resumed_at
FROM (SELECT DISTINCT symbol, made_at FROM log_trades)
QUALIFY (resumed_at IS NULL OR resumed_at > stale_at)
    AND stale_at + INTERVAL 1 MINUTE
        < (SELECT date_trunc('millisecond', max(made_at)) FROM log_trades)
