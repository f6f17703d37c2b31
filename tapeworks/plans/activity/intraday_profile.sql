WITH active AS (
    SELECT *, hour(hour_start) AS hour_of_day FROM hour_aggregates WHERE num_transactions > 0
), slots AS (
    SELECT symbol, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT symbol FROM active)
)
SELECT symbol, hour_of_day::INTEGER AS hour_of_day, count(hour_start) AS num_bars,
       coalesce(sum(a.num_transactions), 0)::BIGINT AS num_transactions,
       coalesce(sum(a.total_volume), 0)::BIGINT AS total_volume,
       coalesce(sum(a.num_transactions), 0)
           / sum(sum(a.num_transactions)) OVER (PARTITION BY symbol) AS trade_share
FROM slots LEFT JOIN active a USING (symbol, hour_of_day)
GROUP BY symbol, hour_of_day
