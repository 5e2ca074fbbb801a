WITH items AS (
    SELECT word_id, unnest(string_split(feats, '|')) AS item, generate_subscripts(string_split(feats, '|'), 1) AS item_num
    FROM {{nested_words}}
), counting AS (
    SELECT word_id, split_part(item, '=', 1) AS feature,
        string_split(arg_max(substr(item, instr(item, '=') + 1), item_num), ',') AS pieces
    FROM items WHERE contains(item, '=') GROUP BY ALL
)
SELECT word_id, feature, feature_value, min(value_num) AS value_num
FROM (SELECT word_id, feature, unnest(pieces) AS feature_value, generate_subscripts(pieces, 1) AS value_num FROM counting)
WHERE feature_value != ''
GROUP BY ALL
