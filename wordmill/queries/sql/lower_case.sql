-- Unicode's default lower-casing. DuckDB's own lacks two special cases: the dotted capital I and the final sigma.
lower(regexp_replace(
    replace({{}}, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\pM*)Σ($|[^\p{Lu}\p{Ll}\p{Lt}])', '\1ς\2', 'g'))
