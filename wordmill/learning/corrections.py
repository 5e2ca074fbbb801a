"""Contextual rules that correct a tagger's most common errors, based on Brill (1992)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    try_element_at,
)

from wordmill.runtime.storage import materialize

SENTENCE_START = "START"
_RULES_PER_CHECKPOINT = 4
_SCHEMA = "lang string, round_num bigint, from_tag string, to_tag string, previous_tag string, gain bigint, n_errors bigint"


class Correction(NamedTuple):
    """A rule that changes ``from_tag`` to ``to_tag`` after ``previous_tag``.

    ``n_errors`` is the number of training errors remaining after the rule is applied.
    """

    lang: str
    round_num: int
    from_tag: str
    to_tag: str
    previous_tag: str
    gain: int
    n_errors: int


def learn_corrections(words: DataFrame, max_rules: int = 10) -> DataFrame:
    """Learn an ordered list of rules per language by comparing the predicted ``upos`` with ``gold_upos``.

    Each iteration greedily selects and applies the rule with the largest error reduction. All languages
    are processed in the same pass, which collects only one rule per language to the driver.
    """
    sorted_words = sort_array(collect_list(struct("word_num", "upos", "gold_upos")))
    sentences = words.groupBy("doc_key", "sentence_num", "lang").agg(
        sorted_words.alias("words")
    )
    sentences = sentences.selectExpr(
        "lang", "words.upos AS tags", "words.gold_upos AS gold"
    )
    learned_rules: list[Correction] = []
    for step in range(max_rules):
        if step % _RULES_PER_CHECKPOINT == 0:
            sentences = materialize(sentences, "tagged-sentences")
        rules = [
            Correction(round_num=step + 1, **row.asDict())
            for row in _find_best_rules(sentences).collect()
        ]
        if not rules:
            break
        learned_rules.extend(rules)
        sentences = _apply_rules(sentences, rules)
    return words.sparkSession.createDataFrame(learned_rules, _SCHEMA)


def _find_best_rules(sentences: DataFrame) -> DataFrame:
    """Return the highest-gain rule per language, scoring candidates from counts by previous, current and gold tag."""
    contexts = arrays_zip(array_prepend("tags", SENTENCE_START), "tags", "gold")
    return (
        sentences.select(
            "lang", inline(contexts).alias("previous_tag", "from_tag", "to_tag")
        )
        .filter("from_tag IS NOT NULL")
        .groupBy("lang", "previous_tag", "from_tag", "to_tag")
        .count()
        .groupBy("lang", "previous_tag", "from_tag")
        .agg(
            expr("sum(if(to_tag = from_tag, count, 0)) AS n_right"),
            expr("sum(if(to_tag = from_tag, 0, count)) AS n_wrong"),
            expr(
                "min(if(to_tag = from_tag, NULL, struct(-count AS change, to_tag))) AS fix"
            ),
        )
        .filter("fix IS NOT NULL")
        .groupBy("lang")
        .agg(
            F.sum("n_wrong").alias("n_wrong"),
            expr(
                "min(struct(fix.change + n_right AS change, from_tag, fix.to_tag, previous_tag)) AS best"
            ),
        )
        .filter("best.change < 0")
        .selectExpr(
            "lang",
            "best.* EXCEPT (change)",
            "-best.change AS gain",
            "n_wrong + best.change AS n_errors",
        )
    )


def _apply_rules(sentences: DataFrame, rules: Sequence[Correction]) -> DataFrame:
    """Apply each language's rule to all its words at once. Languages without a rule have converged and are dropped."""
    rule_by_language = map_from_arrays(
        lit([rule.lang for rule in rules]),
        lit([[rule.previous_tag, rule.from_tag, rule.to_tag] for rule in rules]),
    )
    matches_rule = f"tag = rule[1] AND coalesce(get(tags, index - 1), '{SENTENCE_START}') = rule[0]"
    return (
        sentences.withColumn("rule", try_element_at(rule_by_language, col("lang")))
        .filter("rule IS NOT NULL")
        .selectExpr(
            "lang",
            f"transform(tags, (tag, index) -> if({matches_rule}, rule[2], tag)) AS tags",
            "gold",
        )
    )
