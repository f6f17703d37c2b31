-- Each logged call once, with its counts as numbers where they are valid.
SELECT DISTINCT request_id, requested_at, endpoint, symbol,
       time_bucket(INTERVAL 1 HOUR, requested_at) AS h,
       time_bucket(INTERVAL 1 MINUTE, requested_at) AS m,
       CASE WHEN regexp_full_match(n_minutes, '[0-9]{1,7}')
            THEN nullif(try_cast(n_minutes AS INTEGER), 0) END AS n_minutes,
       CASE WHEN regexp_full_match(top_n, '[0-9]{1,7}')
            THEN nullif(try_cast(top_n AS INTEGER), 0) END AS top_n
FROM api_requests
