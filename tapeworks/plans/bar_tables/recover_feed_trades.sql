-- uses: feed_trades, mended_messages, grains
SELECT grain, symbol, time_bucket(length, made_at) AS bar_start,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume,
       count(*) FILTER (is_mended) AS mended_trades,
       coalesce(sum(size) FILTER (is_mended), 0)::BIGINT AS mended_volume
FROM (
    SELECT made_at, symbol, size, false AS is_mended FROM feed_trades
    UNION ALL
    SELECT made_at, symbol, size, true FROM mended_messages WHERE source = 'feed'
)
JOIN grains ON time_bucket(length, made_at) + 2 * length <= (SELECT max(made_at) FROM feed_trades)
GROUP BY ALL
