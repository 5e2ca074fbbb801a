-- The posts as a corpus: doc is a key for the pair of id and text.
SELECT md5_number(identifier || ':' || text) AS doc, identifier, 'en' AS lang, text FROM {{clean_documents}}
