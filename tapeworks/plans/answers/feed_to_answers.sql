-- uses: feed_messages, feed_trades, grains
WITH watched AS (
    SELECT * FROM feed_trades WHERE symbol IN ('ETHUSD', 'ADAUSD', 'DOGEUSD', 'SOLUSD')
), bars AS (
    SELECT grain, symbol, time_bucket(length, made_at) AS period_start,
           count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
    FROM watched
    JOIN grains ON time_bucket(length, made_at) + 2 * length <= (SELECT max(made_at) FROM watched)
    GROUP BY ALL
), six_hours AS (
    SELECT * FROM bars
    WHERE grain = 'hour'
      AND period_start >= '2024-01-30 04:00:00+00' AND period_start < '2024-01-30 10:00:00+00'
)
SELECT 'counts' AS answer, symbol, period_start, num_transactions FROM six_hours
UNION ALL BY NAME
SELECT 'volume' AS answer, symbol, period_start, total_volume FROM six_hours
UNION ALL BY NAME
SELECT 'stats' AS answer, symbol, period_start, num_transactions, total_volume
FROM bars
WHERE grain = 'hour'
  AND period_start >= '2024-01-29 23:00:00+00' AND period_start < '2024-01-30 11:00:00+00'
UNION ALL BY NAME
SELECT 'recent' AS answer, 'ETHUSD' AS symbol, TIMESTAMPTZ '2024-01-30 09:29:00+00' AS period_start,
       coalesce(sum(num_transactions), 0)::BIGINT AS num_transactions
FROM bars b
WHERE grain = 'minute' AND b.symbol = 'ETHUSD'
  AND b.period_start >= '2024-01-30 09:29:00+00' AND b.period_start < '2024-01-30 11:29:00+00'
UNION ALL BY NAME (
    SELECT 'top' AS answer, symbol, TIMESTAMPTZ '2024-01-30 10:30:00+00' AS period_start,
           sum(b.total_volume)::BIGINT AS total_volume
    FROM bars b
    WHERE grain = 'minute'
      AND b.period_start >= '2024-01-30 10:30:00+00' AND b.period_start < '2024-01-30 11:30:00+00'
    GROUP BY symbol
    ORDER BY sum(b.total_volume) DESC, symbol
    LIMIT 3
)
UNION ALL BY NAME
SELECT 'price' AS answer, 'ETHUSD' AS symbol, TIMESTAMPTZ '2024-01-30 11:30:00+00' AS period_start,
       last(price ORDER BY frame_seq, pos) FILTER (side = 'Buy') AS buy_price,
       last(price ORDER BY frame_seq, pos) FILTER (side = 'Sell') AS sell_price
FROM feed_messages m
WHERE m.symbol = 'ETHUSD' AND price IS NOT NULL
