-- uses: priced_trades
WITH tracked AS (
    SELECT *, max(price) OVER history AS peak, row_number() OVER history AS place
    FROM priced_trades
    WINDOW history AS (PARTITION BY symbol ORDER BY made_at, seq)
), troughs AS (
    SELECT * FROM tracked
    WHERE price < peak
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price / peak, place) = 1
)
SELECT low.symbol, min(t.made_at) FILTER (t.price = low.peak) AS peak_at, low.peak AS peak_price,
       low.made_at AS trough_at, low.price AS trough_price, 1 - low.price / low.peak AS drawdown,
       min(t.made_at) FILTER (t.place > low.place AND t.price >= low.peak) AS recovered_at
FROM troughs low JOIN tracked t ON t.symbol = low.symbol
GROUP BY ALL
