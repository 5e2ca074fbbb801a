-- One row per entity of parsed_docs, with its text and the day of posting in UTC.
WITH spans AS (
    SELECT * EXCLUDE (sentences, entities), unnest(entities, recursive := true) FROM parsed_docs
), sliced AS (
    SELECT *, substr(body, start_char + 1, end_char - start_char) AS text FROM spans
)
SELECT doc_id, doc_id::VARCHAR AS identifier, account_id, posted_at, parsed_at,
    make_timestamp(epoch_us(posted_at))::DATE AS posted_day, text, {{lower_case text}} AS entity, entity_type AS type,
    start_char::BIGINT AS start_char, end_char::BIGINT AS end_char
FROM sliced
