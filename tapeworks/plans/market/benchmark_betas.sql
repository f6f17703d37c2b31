-- uses: hourly_returns
SELECT symbol, num_hours, if(both_vary, beta, NULL) AS beta,
       if(both_vary, correlation, NULL) AS correlation
FROM (
    SELECT own.symbol, count(*) AS num_hours,
           covar_pop(own.move, led.move) / var_pop(led.move) AS beta,
           corr(own.move, led.move) AS correlation,
           count(DISTINCT own.move) > 1 AND count(DISTINCT led.move) > 1 AS both_vary
    FROM hourly_returns own JOIN hourly_returns led USING (hour_start)
    WHERE led.symbol = 'ETHUSD' AND own.symbol <> 'ETHUSD'
    GROUP BY own.symbol
)
WHERE num_hours >= 12
