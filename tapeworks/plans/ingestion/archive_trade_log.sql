-- uses: log_trades
SELECT *, made_at::DATE AS trade_date FROM log_trades
