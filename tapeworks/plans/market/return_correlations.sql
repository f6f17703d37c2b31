-- uses: priced_trades, hourly_returns
WITH busiest AS (
    SELECT * FROM hourly_returns
    WHERE symbol IN (
        SELECT symbol FROM priced_trades GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 100)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS num_hours,
       CASE WHEN count(DISTINCT a.move) > 1 AND count(DISTINCT b.move) > 1
            THEN corr(a.move, b.move) END AS correlation
FROM busiest a JOIN busiest b ON a.hour_start = b.hour_start AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 12
