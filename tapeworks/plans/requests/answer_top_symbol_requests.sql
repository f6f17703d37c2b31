-- uses: calls
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY total_volume DESC, symbol))::INTEGER
           AS volume_rank,
       symbol, total_volume
FROM (
    SELECT request_id, top_n, b.symbol, coalesce(sum(total_volume), 0)::BIGINT AS total_volume
    FROM calls
    JOIN minute_aggregates b ON minute_start >= m - INTERVAL 60 MINUTE AND minute_start < m
    WHERE endpoint = '/top_cryptos_last_hour' AND top_n IS NOT NULL
    GROUP BY ALL
)
QUALIFY volume_rank <= top_n
