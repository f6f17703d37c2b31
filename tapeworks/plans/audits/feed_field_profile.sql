-- uses: frame_documents
WITH fields AS (
    SELECT received_at, unnest(json_keys(element)) AS field_name,
           unnest(json_type(element, '$.*')) AS written_as
    FROM (SELECT received_at, unnest(elements) AS element FROM frame_documents)
    WHERE json_type(element) = 'OBJECT'
)
SELECT field_name,
       CASE WHEN written_as = 'VARCHAR' THEN 'string'
            WHEN written_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(written_as) END AS json_type,
       count(*) AS num_messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields
GROUP BY ALL
