-- uses: frame_documents
SELECT frame_seq, reader_id, received_at, payload FROM frame_documents WHERE elements IS NOT NULL
