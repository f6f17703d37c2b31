-- uses: complete_trades
SELECT symbol, size, count(*) AS est_trades, (sum(count(*)) OVER ())::BIGINT AS total_trades
FROM complete_trades
GROUP BY symbol, size
QUALIFY est_trades >= 0.0015::DOUBLE * total_trades
