SELECT identifier, text, type, start_char, end_char FROM {{nested_mentions}}
