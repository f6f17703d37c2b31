-- uses: priced_trades
SELECT seq, symbol, made_at::DATE AS trade_date,
       (sum(size) OVER today)::BIGINT AS running_volume,
       sum(price * size) OVER today / running_volume AS running_vwap
FROM priced_trades
WINDOW today AS (PARTITION BY symbol, made_at::DATE ORDER BY made_at, seq)
