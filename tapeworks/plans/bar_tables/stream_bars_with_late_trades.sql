-- uses: log_trades, grains
WITH delivered AS (
    SELECT t.*,
           (SELECT count(*)
            FROM generate_series(TIMESTAMPTZ '2024-01-28 00:00:00+00',
                                 TIMESTAMPTZ '2024-01-30 00:00:00+00', INTERVAL 12 HOUR) c(cut)
            WHERE cut <= logged_at) AS delivery
    FROM log_trades t JOIN trade_log USING (log_partition, log_offset)
), marks AS (
    SELECT delivery,
           max(max(made_at)) OVER (
               ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
    FROM delivered
    GROUP BY delivery
)
SELECT grain, symbol, time_bucket(length, made_at) AS bar_start,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
FROM delivered
JOIN marks USING (delivery)
JOIN grains ON time_bucket(length, made_at) + 2 * length <= (SELECT max(made_at) FROM delivered)
WHERE (time_bucket(length, made_at) + 2 * length <= seen_before) IS NOT TRUE
GROUP BY ALL
