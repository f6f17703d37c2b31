-- uses: sided_trades
SELECT seq, symbol,
       last_value(if(side = 'Buy', price, NULL) IGNORE NULLS) OVER history AS buy_price,
       last_value(if(side = 'Sell', price, NULL) IGNORE NULLS) OVER history AS sell_price,
       10000 * (buy_price - sell_price) / ((buy_price + sell_price) / 2) AS spread_bps,
       epoch_us(made_at) - epoch_us(if(side = 'Buy',
           max(made_at) FILTER (side = 'Sell') OVER history,
           max(made_at) FILTER (side = 'Buy') OVER history)) AS opposite_age_us
FROM sided_trades
WINDOW history AS (PARTITION BY symbol ORDER BY made_at, seq)
QUALIFY opposite_age_us IS NOT NULL
