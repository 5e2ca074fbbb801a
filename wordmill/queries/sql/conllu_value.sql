-- A value as a CoNLL-U field holds it.
coalesce(nullif(translate({{}}, chr(9) || chr(10) || chr(13), '   '), ''), '_')
