-- One row per sentence of parsed_docs.
SELECT doc_id, lang, generate_subscripts(sentences, 1) AS sentence_num, unnest(sentences) AS words FROM parsed_docs
