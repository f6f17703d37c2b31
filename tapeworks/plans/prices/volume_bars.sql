-- uses: priced_trades
SELECT symbol, (volume_before // 5000)::BIGINT AS bar_number,
       min(made_at) AS opened_at, max(made_at) AS closed_at,
       first(price ORDER BY made_at, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY made_at, seq) AS close_price,
       count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
FROM (
    SELECT *, sum(size) OVER (PARTITION BY symbol ORDER BY made_at, seq) - size AS volume_before
    FROM priced_trades
)
GROUP BY ALL
