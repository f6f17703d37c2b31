-- Each frame's JSON object, null if it is none, and the elements of each trade frame's data.
SELECT *,
       CASE WHEN (document ->> '$.table') = 'trade' AND json_type(document, '$.data') = 'ARRAY'
            THEN json_extract(document, '$.data[*]') END AS elements
FROM (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN try(payload::JSON) END AS document
    FROM feed_frames
)
