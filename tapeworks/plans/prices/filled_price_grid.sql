-- uses: priced_trades
WITH quarters AS (
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, made_at) AS traded_in,
           last(price ORDER BY made_at, seq) AS close_price, max(made_at) AS last_trade_at,
           count(*) AS trades, sum(size)::BIGINT AS volume
    FROM priced_trades
    GROUP BY ALL
), grid AS (
    SELECT symbol,
           TIMESTAMPTZ '2024-01-27 12:00:00+00' + to_minutes(15 * unnest(range(288))) AS bar_start
    FROM (SELECT DISTINCT symbol FROM priced_trades)
)
SELECT g.symbol, bar_start, close_price, last_trade_at,
       if(traded_in = bar_start, q.trades, 0) AS num_transactions,
       if(traded_in = bar_start, q.volume, 0) AS total_volume
FROM grid g ASOF JOIN quarters q ON q.symbol = g.symbol AND traded_in <= bar_start
