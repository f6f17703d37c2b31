-- uses: frame_documents, feed_trades
WITH takers AS (
    SELECT frame_seq, pos, symbol, side, made_at, price
    FROM feed_trades
    WHERE side IN ('Buy', 'Sell') AND price > 0 AND isfinite(price)
), quote_elements AS (
    SELECT frame_seq, generate_subscripts(json_extract(document, '$.data[*]'), 1) AS pos,
           unnest(json_extract(document, '$.data[*]')) AS element
    FROM frame_documents
    WHERE (document ->> '$.table') = 'quote' AND json_type(document, '$.data') = 'ARRAY'
), quotes AS (
    SELECT frame_seq, pos, element ->> '$.symbol' AS symbol,
           try_cast(element ->> '$.timestamp' AS TIMESTAMPTZ) AS quoted_at,
           try_cast(element ->> '$.bid' AS DOUBLE) AS bid,
           try_cast(element ->> '$.ask' AS DOUBLE) AS ask
    FROM quote_elements
    WHERE regexp_full_match(
              element ->> '$.timestamp',
              '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
      AND json_type(element, '$.bid') != 'VARCHAR' AND json_type(element, '$.ask') != 'VARCHAR'
      AND quoted_at IS NOT NULL AND symbol IS NOT NULL AND 0 < bid AND bid <= ask AND isfinite(ask)
), clock AS (
    SELECT date_trunc('millisecond', max(made_at)) AS now
    FROM (SELECT made_at FROM takers UNION ALL SELECT quoted_at FROM quotes)
)
SELECT t.*, quoted_at, bid, ask,
       if(side = 'Buy', 20000, -20000) * (price - (bid + ask) / 2) / ((bid + ask) / 2)
           AS effective_spread_bps
FROM takers t
LEFT JOIN quotes q
    ON q.symbol = t.symbol AND quoted_at BETWEEN made_at - INTERVAL 5 MINUTE AND made_at
WHERE made_at + INTERVAL 1 MINUTE < (SELECT now FROM clock)
QUALIFY row_number() OVER (
    PARTITION BY t.frame_seq, t.pos ORDER BY quoted_at DESC, q.frame_seq DESC, q.pos DESC) = 1
