-- uses: complete_trades
SELECT * FROM complete_trades WHERE size > 0 AND price > 0 AND isfinite(price)
