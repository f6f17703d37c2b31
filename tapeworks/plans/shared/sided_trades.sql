-- uses: priced_trades
SELECT * FROM priced_trades WHERE side IN ('Buy', 'Sell')
