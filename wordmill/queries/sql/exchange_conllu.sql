WITH lines AS (
    SELECT sentence_id, word_num, {{conllu_value gold.form}} AS written,
        if(gold.space_after AND word_num < max(word_num) OVER (PARTITION BY sentence_id), ' ', '') AS gap,
        concat_ws(chr(9), word_num, written, {{conllu_value gold.lemma}}, {{conllu_value gold.upos}},
            {{conllu_value gold.xpos}}, {{conllu_value gold.feats}}, gold.head, {{conllu_value gold.deprel}}, '_',
            'NER=' || {{conllu_value gold.entity_tag}} || if(gold.space_after, '', '|SpaceAfter=No')) AS line
    FROM {{treebank_words}}
)
SELECT sentence_id, passage_id, lang, fold, count(*) AS n_words,
    concat_ws(chr(10), '# sent_id = ' || sentence_id, '# passage_id = ' || passage_id,
        '# text = ' || string_agg(written || gap, '' ORDER BY word_num),
        string_agg(line, chr(10) ORDER BY word_num)) AS block
FROM lines JOIN treebank USING (sentence_id) GROUP BY sentence_id, passage_id, lang, fold
