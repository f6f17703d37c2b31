SELECT (row_number() OVER (ORDER BY total_volume DESC, symbol))::INTEGER AS volume_rank, *
FROM (
    SELECT symbol, coalesce(sum(total_volume), 0)::BIGINT AS total_volume
    FROM minute_aggregates
    WHERE minute_start >= '2024-01-30 10:30:00+00' AND minute_start < '2024-01-30 11:30:00+00'
    GROUP BY symbol
)
QUALIFY volume_rank <= 10
