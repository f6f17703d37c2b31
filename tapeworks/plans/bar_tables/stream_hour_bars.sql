-- uses: closed_log_bars
SELECT symbol, bar_start AS hour_start, num_transactions, total_volume
FROM closed_log_bars
WHERE grain = 'hour'
