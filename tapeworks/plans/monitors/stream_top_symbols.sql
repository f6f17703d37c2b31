-- uses: log_trades
WITH windowed AS (
    SELECT symbol, size,
           time_bucket(INTERVAL 5 MINUTE, made_at) + to_minutes(unnest(range(5, 61, 5)))
               AS window_end
    FROM log_trades
)
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY sum(size) DESC, symbol))::INTEGER
           AS volume_rank,
       symbol, sum(size)::BIGINT AS total_volume
FROM windowed
WHERE window_end <= (SELECT max(made_at) FROM log_trades) - INTERVAL 1 MINUTE
GROUP BY window_end, symbol
QUALIFY volume_rank <= 5
