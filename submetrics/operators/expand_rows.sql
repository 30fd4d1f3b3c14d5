-- One numbered row per full thousand words of each document.
SELECT d.document_metadata_id, CAST(g.seq AS INTEGER)
FROM document_metadata d, generate_series(1, CAST(floor(d.word_count / 1000) AS BIGINT)) g(seq)
WHERE floor(d.word_count / 1000) > 0
