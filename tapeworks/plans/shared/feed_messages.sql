-- uses: messages
SELECT place AS frame_seq, step::INTEGER AS pos, document ->> '$.match_id' AS match_id,
       made_at, symbol, side, size, price
FROM messages
WHERE source = 'feed' AND json_type(document) = 'OBJECT'
