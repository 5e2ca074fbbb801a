"""Assign lemmas, tags and features using a lexicon, word shapes and suffix rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lower, when

from wordmill.functions.text import starts_with_category
from wordmill.runtime.joins import lookup_words
from wordmill.sources.resources import Resources

# Languages that capitalize every noun, so capitalization does not indicate a proper noun.
CAPITALIZED_NOUN_LANGUAGES = ("de",)

# Rules are keyed by this many trailing characters of their suffix, so few rules share a key.
_ENDING_CHARS = 4


def tag_words(
    words: DataFrame,
    resources: Resources,
    capitalized_nouns: Sequence[str] = CAPITALIZED_NOUN_LANGUAGES,
) -> DataFrame:
    """Add ``lemma, upos, xpos, feats`` to rows of ``doc_key, lang, word, opens_sentence``.

    The first matching rule applies:

    1. the most frequent lexicon entry for the lowercased word;
    2. a non-letter first character: NUM, PUNCT or SYM;
    3. a capitalized word in mid-sentence, except in the ``capitalized_nouns`` languages: PROPN;
    4. the longest matching suffix rule whose minimum word length is met;
    5. NOUN.

    ``lang`` is part of each join key, so a multilingual corpus is tagged in a single pass.
    """
    entries = (
        resources.table("lexicon")
        .groupBy("lang", "form")
        .agg(
            expr(
                "max_by(struct(lemma, upos, xpos, feats), struct(frequency, ~entry_id)) AS analysis"
            )
        )
    )
    with_lexicon = lookup_words(
        words.withColumn("form", lower("word")), entries, ["lang", "form"]
    )
    with_shape_tags = with_lexicon.withColumn(
        "analysis", coalesce("analysis", _tag_by_shape(capitalized_nouns))
    )
    with_rules, rule_cols = _with_suffix_rules(with_shape_tags, resources)

    analysis = coalesce(
        "analysis", *map(_tag_by_suffix, rule_cols), _minimal_analysis("NOUN")
    )
    tagged = with_rules.withColumn("analysis", analysis).select("*", "analysis.*")
    return tagged.drop("form", "analysis", *rule_cols)


def _minimal_analysis(upos: str, lemma: str = "form") -> Column:
    return expr(
        f"struct({lemma} AS lemma, '{upos}' AS upos, string(NULL) AS xpos, string(NULL) AS feats)"
    )


def _tag_by_shape(capitalized_nouns: Sequence[str]) -> Column:
    word = col("word")
    non_letter_tag = (
        when(starts_with_category(word, "P"), _minimal_analysis("PUNCT"))
        .when(starts_with_category(word, "N"), _minimal_analysis("NUM"))
        .otherwise(_minimal_analysis("SYM"))
    )
    expects_capital = col("opens_sentence") | col("lang").isin(
        *capitalized_nouns
    ).eqNullSafe(True)
    is_propn = ~expects_capital & starts_with_category(word, "Lu")
    shape_tag = when(~starts_with_category(word, "L"), non_letter_tag).when(
        is_propn, _minimal_analysis("PROPN", lemma="word")
    )
    # Fast path: most words start with a-z and can skip the regex checks.
    return when(~((word >= "a") & (word < "{")), shape_tag)


def _with_suffix_rules(
    words: DataFrame, resources: Resources
) -> tuple[DataFrame, list[str]]:
    """Join candidate suffix rules onto words without an ``analysis``, adding one column per ending length.

    Returns the DataFrame and the new column names, longest ending first. Each word joins only the few rules that could
    match, rather than all that share its last letter. Shorter endings are skipped once an ending's first rule matches.
    """
    max_chars = max(_ENDING_CHARS, resources.shortest_suffix)
    rule_cols = []
    rules = _rules_by_ending(resources.table("suffix_rules"), max_chars)
    needs_lookup = "analysis IS NULL"
    for n_chars in range(max_chars, resources.shortest_suffix - 1, -1):
        rule_cols.append(f"rules{n_chars}")
        with_ending = words.withColumn(
            "ending", expr(f"if({needs_lookup}, right(form, {n_chars}), NULL)")
        )
        words = lookup_words(with_ending, rules, ["lang", "ending"]).withColumnRenamed(
            "rules", rule_cols[-1]
        )
        needs_lookup = f"ending IS NOT NULL AND ({_rule_condition_sql(f'get({rule_cols[-1]}, 0)')}) IS NOT TRUE"
    return words.drop("ending"), rule_cols


def _rules_by_ending(suffix_rules: DataFrame, n_chars: int) -> DataFrame:
    """Group rules by language and ending of up to ``n_chars`` characters, sorted longest suffix first."""
    rule = "struct(length(suffix) AS n_chars, suffix, min_length, replacement, upos, xpos, feats)"
    return suffix_rules.groupBy(
        "lang", expr(f"right(suffix, {n_chars}) AS ending")
    ).agg(expr(f"sort_array(collect_set({rule}), false) AS rules"))


def _tag_by_suffix(rules: str) -> Column:
    """Return the analysis from the first matching suffix rule.

    Spark evaluates lambdas in interpreted mode, so the first rule, usually the only one, is checked without them.
    """
    first_rule = f"get({rules}, 0)"
    fallback = f"get(transform(filter({rules}, rule -> {_rule_condition_sql('rule')}), rule -> {_rule_analysis_sql('rule')}), 0)"
    return expr(
        f"CASE WHEN {_rule_condition_sql(first_rule)} THEN {_rule_analysis_sql(first_rule)} WHEN size({rules}) > 1 THEN {fallback} END"
    )


def _rule_condition_sql(rule: str) -> str:
    return f"endswith(form, {rule}.suffix) AND {rule}.min_length <= length(form)"


def _rule_analysis_sql(rule: str) -> str:
    lemma = f"left(form, length(form) - {rule}.n_chars) || {rule}.replacement"
    return f"struct({lemma} AS lemma, {rule}.upos AS upos, {rule}.xpos AS xpos, {rule}.feats AS feats)"
