SELECT symbol, minute_start, num_transactions::BIGINT AS num_transactions,
       count(*) OVER day_before AS baseline_bars,
       avg(num_transactions) OVER day_before AS baseline_mean,
       num_transactions / baseline_mean AS spike_ratio
FROM minute_aggregates
WHERE num_transactions > 0
WINDOW day_before AS (PARTITION BY symbol ORDER BY epoch(minute_start)
                      RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_bars >= 10
    AND num_transactions * baseline_bars >= 5 * sum(num_transactions) OVER day_before
