-- uses: log_trades, grains
-- The bars that are closed once the whole log has arrived at once.
SELECT grain, symbol, time_bucket(length, made_at) AS bar_start,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
FROM log_trades
JOIN grains ON time_bucket(length, made_at) + 2 * length <= (SELECT max(made_at) FROM log_trades)
GROUP BY ALL
