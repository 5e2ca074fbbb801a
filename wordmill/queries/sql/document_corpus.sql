-- The long documents as a corpus.
SELECT doc_id AS doc, doc_id::VARCHAR AS identifier, lang, text FROM documents WHERE text IS NOT NULL
