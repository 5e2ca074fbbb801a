-- The words of the enclosing query's table corpus, each with the white space (gap) before it.
WITH cut AS (
    SELECT doc, identifier, lang,
        regexp_extract_all(text, '[\t-\r\pZ]*(?:(?:[0-9](?:[.,][0-9])+|[\pL\pM\pN])+|[^\t-\r\pZ])') AS pieces
    FROM corpus
), pieces AS (
    SELECT doc, identifier, lang, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS token_num FROM cut
), placed AS (
    SELECT *, regexp_extract(piece, '^[\t-\r\pZ]*') AS gap,
        (sum(length(piece)) OVER (PARTITION BY doc ORDER BY token_num))::BIGINT AS end_char
    FROM pieces
)
SELECT doc, identifier, lang, token_num, gap, substr(piece, length(gap) + 1) AS word,
    end_char - length(piece) + length(gap) AS start_char, end_char
FROM placed
