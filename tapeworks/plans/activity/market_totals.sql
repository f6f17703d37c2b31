WITH levelled AS (
    SELECT num_transactions, total_volume,
           unnest(['symbol_day', 'symbol', 'hour', 'day', 'all']) AS total_level,
           unnest([b.symbol, b.symbol, NULL, NULL, NULL]) AS symbol,
           unnest([date_trunc('day', hour_start), NULL, hour_start,
                   date_trunc('day', hour_start), NULL]) AS period_start
    FROM hour_aggregates b
)
SELECT total_level, symbol, period_start, count(*) AS num_bars,
       coalesce(sum(num_transactions), 0)::BIGINT AS num_transactions,
       coalesce(sum(total_volume), 0)::BIGINT AS total_volume
FROM levelled
GROUP BY ALL
