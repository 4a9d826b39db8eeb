SELECT ingest_seq, row_number() OVER (ORDER BY ingest_seq) AS review_id FROM store_dump
