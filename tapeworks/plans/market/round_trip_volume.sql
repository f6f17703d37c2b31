-- uses: sided_trades
SELECT symbol, made_at::DATE AS trade_date,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume,
       count(*) FILTER (is_reversal) AS reversed_trades,
       coalesce(sum(size) FILTER (is_reversal), 0)::BIGINT AS reversed_volume,
       reversed_volume / total_volume AS reversed_share
FROM (
    SELECT *, side <> lag(side) OVER same_size
              AND made_at <= lag(made_at) OVER same_size + INTERVAL 1 MINUTE
              AND price / lag(price) OVER same_size BETWEEN 0.999 AND 1.001 AS is_reversal
    FROM sided_trades
    WINDOW same_size AS (PARTITION BY symbol, size ORDER BY made_at, seq)
)
GROUP BY symbol, trade_date
