-- Only empty strings change on the way through CSV.
SELECT * REPLACE (nullif(word, '') AS word, nullif(lemma, '') AS lemma, nullif(upos, '') AS upos, nullif(xpos, '') AS xpos)
FROM {{flat_part_of_speech_job}}
