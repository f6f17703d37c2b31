-- uses: calls
WITH asked AS (
    SELECT endpoint, h, endpoint = '/aggregated_stats/last_12_hours' AS is_twelve,
           count(*) AS num_requests
    FROM calls
    WHERE endpoint IN ('/transactions/last_6_hours', '/volume/last_6_hours',
                       '/aggregated_stats/last_12_hours')
    GROUP BY ALL
)
SELECT endpoint, h AS request_hour, symbol, hour_start,
       if(endpoint = '/volume/last_6_hours', NULL, num_transactions)::BIGINT AS num_transactions,
       if(endpoint = '/transactions/last_6_hours', NULL, total_volume)::BIGINT AS total_volume,
       num_requests
FROM asked
JOIN hour_aggregates
  ON hour_start >= h - to_hours(if(is_twelve, 12, 7))
 AND hour_start < h - to_hours(if(is_twelve, 0, 1))
