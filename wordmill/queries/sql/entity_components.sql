WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([entity_a, entity_b]) AS source, unnest([entity_b, entity_a]) AS target FROM {{entity_cooccurrence}}
), reached AS (
    -- Only an entity that is smaller than all its neighbours can name a component.
    SELECT source AS entity, source AS origin FROM links GROUP BY source HAVING source < min(target)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = entity WHERE target > origin
)
SELECT entity, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY entity
