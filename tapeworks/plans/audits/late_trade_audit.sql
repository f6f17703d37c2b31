-- uses: complete_trades, grains
WITH marked AS (
    SELECT symbol, size, epoch_us(made_at) AS made_us,
           epoch_us(max(made_at) OVER (
               ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS high_mark_us
    FROM complete_trades
), choices AS (
    SELECT grain, epoch_us(length) AS length_us, unnest([0, 1, 5, 15, 60, 360]) AS delay_minutes
    FROM grains
)
SELECT grain, delay_minutes, count(symbol) AS lost_trades,
       coalesce(sum(size), 0)::BIGINT AS lost_volume,
       count(DISTINCT (symbol, made_us // length_us)) FILTER (symbol IS NOT NULL) AS bars_hit
FROM choices
LEFT JOIN marked
  ON (made_us // length_us + 1) * length_us <= high_mark_us - delay_minutes::BIGINT * 60000000
GROUP BY ALL
