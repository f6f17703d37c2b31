-- uses: complete_trades
SELECT * FROM complete_trades
