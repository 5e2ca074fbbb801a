WITH sentences AS (
    SELECT doc_id, lang, unnest(sentences) AS words, generate_subscripts(sentences, 1) AS sentence_num FROM parsed_docs
), listed AS (
    SELECT doc_id, lang, sentence_num, generate_subscripts(words, 1) AS word_num, unnest(words, recursive := true)
    FROM sentences
), words AS (
    SELECT *, start_char IS NOT NULL AND end_char IS NOT NULL AS is_placed,
        count(*) FILTER (start_char IS NOT NULL AND end_char IS NOT NULL)
            OVER (PARTITION BY doc_id ORDER BY sentence_num, word_num) AS n_placed
    FROM listed
), runs AS (
    SELECT doc_id, n_placed, string_agg(form, ' ' ORDER BY word_num) AS parts
    FROM words WHERE NOT is_placed
    GROUP BY doc_id, n_placed HAVING count(*) > 1 AND min(sentence_num) = max(sentence_num)
), gaps AS (
    SELECT docs.lang, parts, body, coalesce(earlier.end_char, 0)::BIGINT AS gap_start,
        coalesce(later.start_char, length(body)) AS gap_end
    FROM runs JOIN parsed_docs AS docs USING (doc_id)
    LEFT JOIN words AS earlier ON earlier.is_placed AND earlier.doc_id = runs.doc_id AND earlier.n_placed = runs.n_placed
    LEFT JOIN words AS later ON later.is_placed AND later.doc_id = runs.doc_id AND later.n_placed = runs.n_placed + 1
), aligned AS (
    WITH corpus AS (
        SELECT row_number() OVER () AS doc, parts AS identifier, lang,
            substr(body, gap_start + 1, gap_end - gap_start) AS text
        FROM gaps WHERE gap_start >= 0 AND gap_end BETWEEN gap_start AND length(body)
    )
    SELECT lang, {{lower_case word}} AS form, {{lower_case identifier}} AS expansion
    FROM {{corpus_tokens}} QUALIFY count(*) OVER (PARTITION BY doc) = 1
), contractions AS (
    SELECT lang, form, first(expansion ORDER BY n DESC, expansion) AS expansion, sum(n)::BIGINT AS n_aligned
    FROM (SELECT lang, form, expansion, count(*) AS n FROM aligned GROUP BY ALL)
    GROUP BY lang, form
), whole AS (
    SELECT lang, {{lower_case words.form}} AS form, count(*) AS n_whole FROM words WHERE is_placed GROUP BY ALL
), in_posts AS (
    WITH corpus AS {{multilingual_post_corpus}}
    SELECT lang, {{lower_case word}} AS form, count(*) AS n_found FROM {{corpus_tokens}} GROUP BY ALL
)
SELECT lang, form, expansion, n_aligned, coalesce(n_found, 0) AS n_expanded
FROM contractions LEFT JOIN whole USING (lang, form) LEFT JOIN in_posts USING (lang, form)
WHERE n_aligned > coalesce(n_whole, 0)
