-- uses: closed_log_bars
SELECT symbol, bar_start AS minute_start, num_transactions, total_volume
FROM closed_log_bars
WHERE grain = 'minute'
