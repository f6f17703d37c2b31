-- uses: priced_trades, hourly_returns
WITH RECURSIVE leaders AS (
    SELECT symbol FROM priced_trades GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 50
), links AS (
    SELECT own.symbol, led.symbol AS linked_to
    FROM hourly_returns own JOIN hourly_returns led USING (hour_start)
    WHERE led.symbol IN (FROM leaders) AND led.symbol <> own.symbol
    GROUP BY own.symbol, led.symbol
    HAVING count(*) >= 12 AND count(DISTINCT own.move) > 1 AND count(DISTINCT led.move) > 1
       AND corr(own.move, led.move) > 0.6
    QUALIFY row_number() OVER (
        PARTITION BY own.symbol ORDER BY round(corr(own.move, led.move), 12) DESC, led.symbol) = 1
), edges AS (
    SELECT symbol AS here, linked_to AS there FROM links
    UNION
    SELECT linked_to, symbol FROM links
), reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM priced_trades
    UNION
    SELECT symbol, there FROM reached JOIN edges ON here = member
)
SELECT symbol, linked_to, min(member) AS group_symbol, count(*) AS group_size
FROM reached LEFT JOIN links USING (symbol)
GROUP BY ALL
