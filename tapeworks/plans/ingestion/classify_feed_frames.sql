-- uses: frame_documents, feed_trades
SELECT frame_seq,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN (document ->> '$.table') IS NULL THEN 'control'
            WHEN (document ->> '$.table') <> 'trade' THEN 'other_table'
            WHEN elements IS NULL THEN 'bad_data'
            ELSE 'trade' END AS kind,
       coalesce(len(elements), 0) AS num_elements,
       (SELECT count(*) FROM feed_trades t WHERE t.frame_seq = f.frame_seq) AS num_valid
FROM frame_documents f
