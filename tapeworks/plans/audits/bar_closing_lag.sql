-- uses: complete_trades, grains
WITH periods AS (
    SELECT DISTINCT grain, unnest([0, 1, 5, 15, 60, 360]) AS delay_minutes,
           time_bucket(length, made_at) + length AS bar_end
    FROM complete_trades JOIN grains ON true
), first_from AS (
    SELECT DISTINCT made_at, arg_min(received_at, seq) OVER (ORDER BY made_at DESC) AS closed_at
    FROM complete_trades
)
SELECT grain, delay_minutes, bar_end, closed_at, epoch_us(closed_at) - epoch_us(bar_end) AS lag_us
FROM periods ASOF LEFT JOIN first_from ON bar_end + to_minutes(delay_minutes) <= made_at
