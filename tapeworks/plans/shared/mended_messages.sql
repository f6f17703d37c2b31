-- uses: messages
-- The invalid messages that are valid once quoted numbers and epoch times are respelled.
SELECT * FROM (
    SELECT source, place, step,
           CASE WHEN json_type(document, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                     AND regexp_full_match(document ->> '$.timestamp', '\d{10}|\d{13}|\d{16}')
                THEN make_timestamp(rpad(document ->> '$.timestamp', 16, '0')::BIGINT)::TIMESTAMPTZ
                ELSE made_at END AS made_at,
           symbol, side,
           CASE WHEN json_type(document, '$.size') = 'VARCHAR'
                     AND regexp_full_match(document ->> '$.size', '-?(0|[1-9]\d*)')
                THEN try_cast(document ->> '$.size' AS INTEGER)::BIGINT ELSE size END AS size,
           CASE WHEN regexp_full_match(
                    document ->> '$.price', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                     AND isfinite(try_cast(document ->> '$.price' AS DOUBLE))
                THEN try_cast(document ->> '$.price' AS DOUBLE) ELSE price END AS price
    FROM messages
    WHERE made_at IS NULL OR symbol IS NULL OR side IS NULL OR size IS NULL OR price IS NULL
)
WHERE COLUMNS(['made_at', 'symbol', 'side', 'size', 'price']) IS NOT NULL
