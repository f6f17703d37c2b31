-- uses: log_trades
WITH paused AS (
    SELECT *, made_at > lag(made_at) OVER history + INTERVAL 60 SECOND AS follows_pause
    FROM log_trades
    WINDOW history AS (PARTITION BY symbol ORDER BY made_at)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY symbol ORDER BY made_at) AS burst
    FROM paused
)
SELECT symbol, min(made_at) AS first_trade_at, max(made_at) AS last_trade_at,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
FROM numbered
GROUP BY symbol, burst
HAVING num_transactions >= 5
   AND last_trade_at + INTERVAL 120 SECOND
       <= (SELECT date_trunc('millisecond', max(made_at)) FROM log_trades)
