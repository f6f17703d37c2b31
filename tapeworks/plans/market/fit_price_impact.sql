-- uses: sided_trades
SELECT symbol, count(*) AS num_periods, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT symbol, sum(if(side = 'Buy', size, -size)) / sum(size) AS x,
           10000 * ln(last(price ORDER BY made_at, seq) / first(price ORDER BY made_at, seq)) AS y
    FROM sided_trades
    GROUP BY symbol, time_bucket(INTERVAL 15 MINUTE, made_at)
    HAVING count(*) >= 2
)
GROUP BY symbol
HAVING count(*) >= 10 AND count(DISTINCT x) > 1
