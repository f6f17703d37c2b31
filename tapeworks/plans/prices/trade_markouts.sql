-- uses: sided_trades
WITH instants AS (
    SELECT symbol, made_at, arg_max(price, seq) AS price FROM sided_trades GROUP BY ALL
)
SELECT seq, t.symbol, one.price AS price_1m, five.price AS price_5m,
       if(side = 'Buy', 10000, -10000) * (one.price - t.price) / t.price AS markout_1m_bps,
       if(side = 'Buy', 10000, -10000) * (five.price - t.price) / t.price AS markout_5m_bps
FROM sided_trades t
ASOF JOIN instants one ON one.symbol = t.symbol AND one.made_at <= t.made_at + INTERVAL 1 MINUTE
ASOF JOIN instants five ON five.symbol = t.symbol AND five.made_at <= t.made_at + INTERVAL 5 MINUTE
