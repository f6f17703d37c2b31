-- uses: priced_trades
WITH spells AS (
    SELECT symbol, price, made_at AS since,
           lead(made_at) OVER (PARTITION BY symbol ORDER BY made_at, seq) AS until
    FROM priced_trades
), hours AS (
    SELECT DISTINCT symbol, time_bucket(INTERVAL 1 HOUR, made_at) AS hour_start,
           hour_start + INTERVAL 1 HOUR AS hour_end
    FROM priced_trades
), held AS (
    SELECT h.symbol, hour_start, price,
           epoch_us(least(until, hour_end)) - epoch_us(greatest(since, hour_start)) AS held_us
    FROM hours h
    JOIN spells s
      ON s.symbol = h.symbol AND since < hour_end AND coalesce(until, 'infinity') > hour_start
)
SELECT symbol, hour_start, sum(held_us)::BIGINT AS covered_us,
       sum(price * held_us) / sum(held_us) AS twap
FROM held
GROUP BY ALL
