-- uses: priced_trades
WITH recent AS (
    SELECT symbol, last(price ORDER BY made_at, seq) AS last_price,
           max(price) AS high_price, min(price) AS low_price, count(*) AS num_transactions,
           sum(size)::BIGINT AS total_volume, sum(price * size) AS turnover
    FROM priced_trades
    WHERE made_at >= '2024-01-29 11:30:45+00' AND made_at < '2024-01-30 11:30:45+00'
    GROUP BY symbol
), earlier AS (
    SELECT symbol, last(price ORDER BY made_at, seq) AS prior_price
    FROM priced_trades
    WHERE made_at < '2024-01-29 11:30:45+00'
    GROUP BY symbol
)
SELECT symbol, last_price, prior_price, last_price / prior_price - 1 AS price_change,
       high_price, low_price, num_transactions, total_volume, turnover
FROM recent LEFT JOIN earlier USING (symbol)
