SELECT 'series' AS shape, symbol AS subject,
       json_object(symbol, list({'hour': strftime(hour_start, '%Y-%m-%dT%H:%M:%S'),
                                 'num_transactions': num_transactions,
                                 'total_volume': total_volume} ORDER BY hour_start))::VARCHAR
           AS document
FROM hour_aggregates
WHERE hour_start >= '2024-01-29 23:00:00+00' AND hour_start < '2024-01-30 11:00:00+00'
GROUP BY symbol
UNION ALL
SELECT 'count', symbol,
       json_object('symbol', symbol, 'num_trades', coalesce(sum(num_transactions) FILTER (
           minute_start >= '2024-01-30 09:29:00+00' AND minute_start < '2024-01-30 11:29:00+00'
       ), 0)::BIGINT)::VARCHAR
FROM minute_aggregates
GROUP BY symbol
UNION ALL
SELECT 'ranking', 'top',
       json_object('top_cryptocurrencies', coalesce(
           list({'symbol': symbol, 'total_volume': volume} ORDER BY volume DESC, symbol), []
       ))::VARCHAR
FROM (
    SELECT symbol, coalesce(sum(total_volume), 0)::BIGINT AS volume
    FROM minute_aggregates
    WHERE minute_start >= '2024-01-30 10:30:00+00' AND minute_start < '2024-01-30 11:30:00+00'
    GROUP BY symbol
    ORDER BY volume DESC, symbol
    LIMIT 10
)
