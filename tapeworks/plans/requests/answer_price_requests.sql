-- uses: calls
WITH updates AS (
    SELECT symbol, side, received_at, arg_max(price, seq) AS price
    FROM trades
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT request_id, c.symbol, buys.price AS buy_price, sells.price AS sell_price
FROM calls c
ASOF LEFT JOIN (FROM updates WHERE side = 'Buy') buys
  ON buys.symbol = c.symbol AND buys.received_at <= requested_at
ASOF LEFT JOIN (FROM updates WHERE side = 'Sell') sells
  ON sells.symbol = c.symbol AND sells.received_at <= requested_at
WHERE endpoint = '/current_price' AND c.symbol IS NOT NULL
