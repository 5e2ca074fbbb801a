SELECT 'lexicon' AS resource, lang, form AS entry, upos AS entry_value FROM {{build_lexicon}}
UNION ALL SELECT 'suffix', lang, suffix, upos FROM {{build_suffix_table}}
UNION ALL SELECT kind, lang, form, NULL FROM {{treebank_cues}}
UNION ALL SELECT 'name', 'all', phrase, entity_type FROM {{treebank_names}}
UNION ALL SELECT 'polarity', lang, form, score::VARCHAR FROM {{rated_polarity}}
