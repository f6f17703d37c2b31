-- uses: frame_documents
-- The trade messages of the feed and of the log, with every field of the wrong form as null.
SELECT source, place, step, document,
       CASE WHEN regexp_full_match(
                document ->> '$.timestamp',
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(document ->> '$.timestamp' AS TIMESTAMPTZ) END AS made_at,
       document ->> '$.symbol' AS symbol,
       document ->> '$.side' AS side,
       CASE WHEN json_type(document, '$.size') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.size' AS INTEGER)::BIGINT END AS size,
       CASE WHEN json_type(document, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR (document ->> '$.price') IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(document ->> '$.price' AS DOUBLE) END AS price
FROM (
    SELECT 'feed' AS source, frame_seq AS place, generate_subscripts(elements, 1) - 1 AS step,
           unnest(elements) AS document
    FROM frame_documents
    UNION ALL
    SELECT 'log', log_partition, log_offset,
           CASE WHEN try(json_type(text)) = 'OBJECT' THEN try(text::JSON) END
    FROM (SELECT *, try(decode(payload)) AS text FROM trade_log)
)
