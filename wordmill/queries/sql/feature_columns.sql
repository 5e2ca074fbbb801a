-- The morphology table from the enclosing query's table analysed.
WITH split AS (
    SELECT *, list_transform(
        ['Number', 'Mood', 'Person', 'Tense', 'VerbForm', 'Case', 'Gender', 'PronType', 'Degree', 'Definite',
         'NumForm', 'NumType', 'Voice'],
        lambda name: nullif(substr(
            list_filter(string_split(feats, '|'), lambda item: starts_with(item, name || '='))[-1], length(name) + 2), '')
    ) AS found
    FROM analysed
)
SELECT identifier, sentence_num, word_num, word_id, word, lemma,
    found[1] AS features_Number, found[2] AS features_Mood, found[3] AS features_Person, found[4] AS features_Tense,
    found[5] AS features_VerbForm, found[6] AS features_Case, found[7] AS features_Gender,
    found[8] AS features_PronType, found[9] AS features_Degree, found[10] AS features_Definite,
    found[11] AS features_NumForm, found[12] AS features_NumType, found[13] AS features_Voice, start_char, end_char
FROM split
