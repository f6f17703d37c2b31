SELECT bar_minutes, symbol, time_bucket(to_minutes(bar_minutes), minute_start) AS bar_start,
       count(*) AS active_minutes,
       coalesce(sum(num_transactions), 0)::BIGINT AS num_transactions,
       coalesce(sum(total_volume), 0)::BIGINT AS total_volume,
       first(minute_start ORDER BY coalesce(total_volume, 0) DESC, minute_start) AS busiest_minute
FROM (SELECT *, unnest([5, 15, 240, 1440]) AS bar_minutes FROM minute_aggregates)
GROUP BY ALL
