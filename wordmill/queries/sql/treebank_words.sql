-- One row per word of the treebank; gold holds its hand-made labels.
SELECT sentence_id, lang, fold, generate_subscripts(words, 1) AS word_num, unnest(words) AS gold FROM treebank
