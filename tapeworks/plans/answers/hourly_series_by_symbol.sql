SELECT symbol,
       list({'hour_start': hour_start,
             'num_transactions': num_transactions::BIGINT,
             'total_volume': total_volume::BIGINT} ORDER BY hour_start) AS series
FROM hour_aggregates
WHERE hour_start >= '2024-01-29 23:00:00+00' AND hour_start < '2024-01-30 11:00:00+00'
GROUP BY symbol
