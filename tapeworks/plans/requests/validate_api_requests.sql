-- uses: calls
WITH checked AS (
    SELECT *,
           CASE WHEN endpoint IN ('/transactions/last_6_hours', '/volume/last_6_hours',
                                  '/aggregated_stats/last_12_hours') THEN 200
                WHEN endpoint = '/trades/last_n_minutes'
                    THEN if(symbol IS NULL OR n_minutes IS NULL, 422, 200)
                WHEN endpoint = '/top_cryptos_last_hour' THEN if(top_n IS NULL, 422, 200)
                WHEN endpoint = '/current_price' THEN if(symbol IS NULL, 422, 200)
                ELSE 404 END AS status,
           CASE WHEN status <> 200 THEN NULL
                WHEN endpoint IN ('/transactions/last_6_hours', '/volume/last_6_hours')
                    THEN [h - INTERVAL 7 HOUR, h - INTERVAL 1 HOUR]
                WHEN endpoint = '/aggregated_stats/last_12_hours' THEN [h - INTERVAL 12 HOUR, h]
                WHEN endpoint = '/trades/last_n_minutes'
                    THEN [m - to_minutes(n_minutes + 1), m - INTERVAL 1 MINUTE]
                WHEN endpoint = '/top_cryptos_last_hour' THEN [m - INTERVAL 60 MINUTE, m]
           END AS bounds
    FROM calls
)
SELECT request_id, status, bounds[1] AS range_start, bounds[2] AS range_end FROM checked
