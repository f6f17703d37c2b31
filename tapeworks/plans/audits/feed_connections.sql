-- uses: frame_documents
WITH numbered AS (
    SELECT *, count(document ->> '$.info') OVER (PARTITION BY reader_id ORDER BY frame_seq)
                  AS greetings
    FROM frame_documents
), connections AS (
    SELECT reader_id, min(frame_seq) AS first_frame_seq,
           arg_min(received_at, frame_seq) AS opened_at,
           arg_max(received_at, frame_seq) AS closed_at, count(*) AS num_frames
    FROM numbered
    GROUP BY reader_id, greetings
)
SELECT *, epoch_us(opened_at) - epoch_us(lag(closed_at) OVER in_order) AS blind_us
FROM connections
WINDOW in_order AS (PARTITION BY reader_id ORDER BY first_frame_seq)
