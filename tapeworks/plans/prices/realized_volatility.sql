-- uses: priced_trades
WITH closes AS (
    SELECT symbol, made_at::DATE AS trade_date, time_bucket(INTERVAL 5 MINUTE, made_at) AS period,
           last(price ORDER BY made_at, seq) AS price
    FROM priced_trades
    GROUP BY ALL
), moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY period)) AS move
    FROM closes
)
SELECT symbol, trade_date, count(*) AS num_returns, sqrt(sum(move * move)) AS volatility,
       max(abs(move)) AS largest_move
FROM moves
WHERE move IS NOT NULL
GROUP BY ALL
