-- uses: calls
WITH asked AS (
    SELECT h, date_trunc('second', requested_at) AS s,
           CASE WHEN endpoint IN ('/transactions/last_6_hours', '/volume/last_6_hours',
                                  '/aggregated_stats/last_12_hours') THEN h::VARCHAR
                WHEN endpoint = '/trades/last_n_minutes' THEN m || ' ' || n_minutes || ' ' || symbol
                WHEN endpoint = '/top_cryptos_last_hour' THEN m || ' ' || top_n
                WHEN endpoint = '/current_price' THEN s || ' ' || symbol END AS question,
           if(endpoint IN ('/transactions/last_6_hours', '/volume/last_6_hours',
                           '/aggregated_stats/last_12_hours', '/trades/last_n_minutes',
                           '/top_cryptos_last_hour', '/current_price'), endpoint, 'other') AS path
    FROM calls
)
SELECT path AS endpoint, h AS hour_start, count(*) AS num_calls,
       count(*) FILTER (question IS NULL) AS num_rejected, max(in_second) AS peak_per_second,
       count(DISTINCT question) AS num_answers
FROM (SELECT *, count(*) OVER (PARTITION BY path, s) AS in_second FROM asked)
GROUP BY path, h
