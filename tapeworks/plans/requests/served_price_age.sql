-- uses: calls
WITH updates AS (
    SELECT DISTINCT symbol, side, received_at FROM trades WHERE price IS NOT NULL
), aged AS (
    SELECT c.symbol,
           CASE WHEN b.received_at IS NOT NULL AND s.received_at IS NOT NULL
                THEN epoch_us(requested_at) - epoch_us(least(b.received_at, s.received_at))
           END AS age
    FROM (SELECT * FROM calls WHERE endpoint = '/current_price' AND symbol IS NOT NULL) c
    ASOF LEFT JOIN (SELECT * FROM updates WHERE side = 'Buy') b
      ON b.symbol = c.symbol AND b.received_at <= requested_at
    ASOF LEFT JOIN (SELECT * FROM updates WHERE side = 'Sell') s
      ON s.symbol = c.symbol AND s.received_at <= requested_at
)
SELECT symbol, count(*) AS num_calls, count(*) - count(age) AS num_incomplete,
       count(*) FILTER (age > 3600e6) AS num_stale, avg(age) AS mean_age_us, max(age) AS max_age_us
FROM aged
GROUP BY symbol
