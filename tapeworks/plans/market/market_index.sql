-- uses: priced_trades, hourly_returns
WITH members AS (
    SELECT symbol, count(*) AS weight, time_bucket(INTERVAL 1 HOUR, min(made_at)) AS first_hour
    FROM priced_trades
    GROUP BY symbol
)
SELECT *, 100 * exp(sum(market_return) OVER (ORDER BY hour_start)) AS index_level
FROM (
    SELECT hour_start, count(*) AS num_symbols, count(*) FILTER (move > 0) AS num_rising,
           count(*) FILTER (move < 0) AS num_falling,
           sum(weight * move)
               / (SELECT sum(weight) FROM members WHERE first_hour < hour_start) AS market_return
    FROM hourly_returns JOIN members USING (symbol)
    GROUP BY hour_start
)
