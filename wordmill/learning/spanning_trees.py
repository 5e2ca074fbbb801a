"""A graph-based, non-projective dependency parser (based on McDonald et al., 2005)."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from wordmill.learning.decoding import best_tree, decode_sentences, score_matrix
from wordmill.learning.features import (
    WORD_KEY,
    hashed_features,
    sentence_window,
    nearest_non_null,
    full_sentence_window,
)
from wordmill.learning.learners import Classifier, LearnedModel
from wordmill.learning.parser import FUNCTION_WORD, INSIDE_PHRASE, Parser
from wordmill.operators.pairs import crossed_pairs
from wordmill.runtime.joins import lookup, partition_by
from wordmill.runtime.session import run_concurrently
from wordmill.runtime.storage import materialize

PIECE_WORDS_SETTING = "spark.wordmill.parsePieceWords"

# Negative sampling uses every word within this distance, plus this many sampled from the whole sentence.
N_NEGATIVE_HEADS = 16

_SENTENCE_KEY = ["doc_key", "sentence_num"]
_ARC_ENDPOINTS = ("word", "head")
_MODIFIER_CONDITION = "upos IN ('ADV', 'PART')"
# Word categories to count between the two endpoints of an arc.
_CROSSED_WORD_CONDITIONS = {
    "predicates": "kind = 'predicate'",
    "nominals": "kind = 'nominal'",
    "breaks": "upos IN ('PUNCT', 'CCONJ', 'SCONJ')",
}


@dataclass(frozen=True)
class TreeParser(LearnedModel):
    """Scores every candidate arc in a sentence and predicts the maximum spanning tree. Arcs may cross.

    Predictions include ``head`` and ``deprel``, as with :class:`Parser`, plus ``head_scores``: the log-odds of each
    word in the sentence being this word's head, where the word's own position represents the root. Arc features cover
    both endpoints, their context and the words between them. A second classifier labels the selected arcs.

    Arcs of long sentences are scored in tiles across the cluster; decoding then needs about 30 bytes per arc in a
    single task. Sentence length is unlimited. For corpora with run-on text, set ``PIECE_WORDS_SETTING`` to parse
    sentences in chunks of that many words. The roots of later chunks are attached to the root of the first.
    """

    arcs: Classifier
    relations: Classifier | None

    inputs = Parser.inputs
    targets = Parser.targets
    metrics = Parser.metrics

    _ARC_TEMPLATES = (
        "word.tag, side, distance",
        "head.tag, side = 0",
        *(
            f"word.tag, head.tag, side, {extra_fields}"
            for extra_fields in (
                *("NULL", "distance", "word.lang", "head.before", "head.after"),
                *(
                    "word.before, distance",
                    "word.after, distance",
                    "word.kind, head.kind, is_closest",
                ),
            )
        ),
        *(
            f"word.kind, head.kind, side, {extra_fields}"
            for extra_fields in (
                *(
                    "NULL",
                    "predicates",
                    "nominals",
                    "breaks",
                    "predicates, nominals, breaks",
                    "head.rank",
                ),
                *(
                    "head.link",
                    "head.link, word.link",
                    "head.link, predicates",
                    "word.opener, word.before_opener",
                ),
            )
        ),
        *(
            f"word.kind, head.kind, side, is_closest, {extra_fields}"
            for extra_fields in (
                *("NULL", "word.before", "word.after", "word.link"),
                *("word.opener", "word.before_opener", "head.opener"),
            )
        ),
        "word.tag, head.kind, side, predicates, nominals",
        "word.cue, head.kind, side, word.after",
        "word.cue, head.kind, side, head.rank",
    )
    _RELATION_TEMPLATES = (
        "word.tag, side",
        "word.tag, head.tag, side",
        "word.cue, head.tag, side",
        "word.cue, head.tag, side, head.ending",
        "word.tag, head.tag, side, word.before",
        *(
            f"word.kind, head.kind, side, {extra_fields}"
            for extra_fields in (
                *(
                    "NULL",
                    "word.opener",
                    "word.link",
                    "word.before",
                    "word.opener, head.auxiliary",
                ),
                *(
                    "head.tag, head.auxiliary",
                    "head.auxiliary, head.ending",
                    "nominals, breaks",
                ),
            )
        ),
    )

    @classmethod
    def train(cls, examples: DataFrame) -> Self:
        endpoint_keys = (_traits_key(cls._ARC_TEMPLATES, end) for end in _ARC_ENDPOINTS)
        gold_head = expr("if(head = 0, word_num, head) AS right_head")
        labelled_word = struct("traits.*", gold_head, "deprel", *endpoint_keys).alias(
            "word"
        )
        words = _with_traits(partition_by(examples, "doc_key")).select(
            *_SENTENCE_KEY, labelled_word
        )
        sentences = materialize(_group_into_sentences(words), "sentences")

        def train_arcs() -> Classifier:
            arc_examples = _build_sampled_arc_examples(sentences, cls._ARC_TEMPLATES)
            return Classifier.train(
                arc_examples, iterations=25, prior_strength=1.0, n_features=2**17
            )

        def train_relations() -> Classifier | None:
            gold_arcs = _build_arcs_to_positions(
                sentences, "array(word.right_head)"
            ).filter("side != 0 AND lower(word.deprel) != 'root'")
            relation_examples = _build_weighted_examples(
                gold_arcs, cls._RELATION_TEMPLATES, col("word.deprel")
            )
            return (
                None
                if relation_examples.isEmpty()
                else Classifier.train(
                    relation_examples, iterations=20, n_features=2**14
                )
            )

        return cls(
            *run_concurrently(examples.sparkSession, train_arcs, train_relations)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        chunk_size = rows.sparkSession.conf.get(PIECE_WORDS_SETTING, None)
        if chunk_size is None:
            return self._parse(rows)
        offset = expr(f"word_num - 1 - (word_num - 1) % {int(chunk_size)}").alias(
            "offset"
        )
        chunk_key_cols = {
            "doc_key": struct("doc_key", offset),
            "word_num": col("word_num") - offset,
        }
        parsed = self._parse(rows.withColumns(chunk_key_cols)).withColumns(
            {
                "doc_key": col("doc_key.doc_key"),
                "word_num": expr("word_num + doc_key.offset"),
                "head": expr("nullif(head, 0) + doc_key.offset"),
            }
        )
        rooted = parsed.withColumn(
            "root_num",
            F.min(expr("if(head IS NULL, word_num, NULL)")).over(
                full_sentence_window()
            ),
        )
        merged_tree_cols = {
            "head": expr("if(word_num = root_num, 0, coalesce(head, root_num))"),
            "deprel": expr("if(head IS NULL AND word_num != root_num, 'dep', deprel)"),
        }
        return rooted.withColumns(merged_tree_cols).drop("root_num")

    def baseline(self, examples: DataFrame) -> Parser:
        return Parser.train(examples)

    def _parse(self, rows: DataFrame) -> DataFrame:
        columns = (
            *WORD_KEY,
            col("traits").alias("word"),
            struct(*rows.columns).alias("row"),
        )
        words = materialize(_with_traits(rows).select(*columns), "words")
        arcs = _build_candidate_arcs(words).withColumn(
            "features", hashed_features(self._ARC_TEMPLATES)
        )
        head_candidates = sort_array(
            collect_list(struct("head.word_num", self.arcs.log_odds().alias("score")))
        )
        arcs_by_word = self.arcs.with_probabilities(arcs).groupBy(
            *_SENTENCE_KEY, "word.word_num"
        )
        scored = words.join(
            arcs_by_word.agg(head_candidates.score.alias("head_scores")).hint("merge"),
            list(WORD_KEY),
        )

        trees = decode_sentences(
            scored,
            _decode_head_traits,
            f"head {words.schema['word'].dataType.simpleString()}",
        )
        trees = _with_positional_features(trees).withColumn(
            "features", hashed_features(self._RELATION_TEMPLATES)
        )
        labelled = (
            self.relations.predict(trees, "name")
            if self.relations
            else trees.withColumn("name", lit("dep"))
        )
        arc_exprs = (
            "if(side = 0, 0, head.word_num) AS head",
            "if(side = 0, 'root', name) AS deprel",
        )
        return labelled.selectExpr("row.*", *arc_exprs, "head_scores")


def _with_traits(words: DataFrame) -> DataFrame:
    """Add ``traits``, a struct of the word attributes needed to compute any arc's features in constant time.

    ``kind`` identifies likely heads of clauses and noun phrases. ``opener`` describes the word preceding this word's
    phrase, ``link`` the most recent clause start, and ``auxiliary`` the previous word, ignoring adverbs and particles.
    """

    def get_previous_non_null(expression: str) -> Column:
        return coalesce(nearest_non_null("lag", expression), lit(""))

    kind_expr = f"""CASE
        WHEN upos = 'VERB' OR previous_class = 'AUX' AND NOT (upos = 'AUX' OR {_MODIFIER_CONDITION}) THEN 'predicate'
        WHEN tag = 'PROPN' AND before != 'PROPN' THEN 'nominal'
        WHEN tag IN ('NOUN', 'PRON', 'NUM', 'SYM') AND after NOT IN ('NOUN', 'SYM') THEN 'nominal'
        ELSE tag END"""
    link_expr = """CASE
        WHEN upos IN ('CCONJ', 'SCONJ') OR upos = 'PRON' AND before IN ('NOUN', 'PROPN')
            OR upos = 'PART' AND before = 'VERB' THEN upos || ' ' || before
        WHEN kind = 'predicate' THEN kind END"""
    word_cols = {
        "tag": expr("upos || if(upos != 'PUNCT' AND endswith(word, '.'), '.', '')"),
        "cue": expr(f"if({FUNCTION_WORD}, lower(word), upos)"),
        "ending": expr("if(upos = 'VERB', right(lower(word), 2), '')"),
    }
    context_cols = {
        "before": lag("tag", 1, "").over(sentence_window()),
        "after": lead("tag", 1, "").over(sentence_window()),
    }
    enriched = words.withColumns(word_cols).withColumns(
        context_cols
        | {
            "previous_class": get_previous_non_null(
                f"if({_MODIFIER_CONDITION}, NULL, upos)"
            )
        }
    )

    cumulative_window = sentence_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    kind_window = Window.partitionBy(*_SENTENCE_KEY, "kind").orderBy("word_num")
    traits = {
        **{
            name: col(name)
            for name in ("word_num", "lang", "kind", *word_cols, *context_cols)
        },
        "n_words": count("*").over(full_sentence_window()),
        "opener": get_previous_non_null(f"if({INSIDE_PHRASE}, NULL, cue)"),
        "before_opener": get_previous_non_null(f"if({INSIDE_PHRASE}, NULL, before)"),
        "link": get_previous_non_null(link_expr),
        "auxiliary": get_previous_non_null(f"if({_MODIFIER_CONDITION}, NULL, cue)"),
        **{
            f"{name}_so_far": count_if(expr(condition)).over(cumulative_window)
            for name, condition in _CROSSED_WORD_CONDITIONS.items()
        },
        **{
            f"{name}_here": expr(f"int({condition})")
            for name, condition in _CROSSED_WORD_CONDITIONS.items()
        },
        "rank": least(row_number().over(kind_window), lit(3)),
        "previous_alike": lag("word_num").over(kind_window),
        "next_alike": lead("word_num").over(kind_window),
    }
    traits_struct = struct(
        *(trait.alias(name) for name, trait in traits.items())
    ).alias("traits")
    return enriched.withColumn("kind", expr(kind_expr)).select(
        *words.columns, traits_struct
    )


def _group_into_sentences(words: DataFrame) -> DataFrame:
    return words.groupBy(*_SENTENCE_KEY).agg(
        sort_array(collect_list("word")).alias("words")
    )


def _build_candidate_arcs(words: DataFrame) -> DataFrame:
    """Pair each ``word`` traits struct with every candidate ``head`` in its sentence, including itself."""
    arcs = crossed_pairs(
        _group_into_sentences(words).withColumn("heads", col("words")),
        "words",
        "heads",
        _SENTENCE_KEY,
    )
    return _with_positional_features(arcs.toDF(*_SENTENCE_KEY, "word", "head"))


def _sample_training_arcs(sentences: DataFrame) -> DataFrame:
    """Pair each word with its gold head and a set of negative samples, bounded regardless of sentence length."""
    nearby_positions = f"sequence(greatest(word.word_num - {N_NEGATIVE_HEADS}, 1), least(word.word_num + {N_NEGATIVE_HEADS}, word.n_words))"
    sampled_positions = ", ".join(
        f"pmod(xxhash64(word.word_num, {seed}), word.n_words) + 1"
        for seed in range(N_NEGATIVE_HEADS)
    )
    return _build_arcs_to_positions(
        sentences,
        f"array_union({nearby_positions}, array(word.right_head, {sampled_positions}))",
    )


def _build_arcs_to_positions(sentences: DataFrame, positions_expr: str) -> DataFrame:
    """Pair each ``word`` with the ``head`` at each position in ``positions_expr``, a SQL array expression."""
    words = sentences.select("words", explode("words").alias("word"))
    exploded = words.selectExpr("*", f"explode_outer({positions_expr}) AS position")
    return _with_positional_features(
        exploded.selectExpr("word", "get(words, int(position - 1)) AS head").filter(
            "head IS NOT NULL"
        )
    )


def _build_weighted_examples(
    arcs: DataFrame, templates: Sequence[str], label: Column
) -> DataFrame:
    """Aggregate arcs with identical features and labels into weighted examples. The loss is unchanged.

    Arcs are grouped by the short, low-cardinality values that the templates reference. Only distinct arcs are hashed,
    and the hashes, which compress poorly, are neither shuffled nor stored here.
    """
    endpoint_cols = [
        struct(
            *(f"{end}.{name}" for name in _find_referenced_traits(templates, end))
        ).alias(end)
        for end in _ARC_ENDPOINTS
    ]
    return _arcs_to_examples(
        _aggregate_arcs(arcs, endpoint_cols, templates, label), templates
    )


def _build_sampled_arc_examples(
    sentences: DataFrame, templates: Sequence[str]
) -> DataFrame:
    """Build weighted examples from the gold and negative arcs, as in :func:`_build_weighted_examples`.

    Arcs far outnumber words, so they are aggregated by their endpoint keys before the traits are joined back in.
    """
    endpoint_keys = [f"{end}_key" for end in _ARC_ENDPOINTS]
    is_gold = expr("string(word.right_head = head.word_num)")
    keyed = _sample_training_arcs(sentences).select(
        "*", *(f"{end}.{end}_key" for end in _ARC_ENDPOINTS)
    )
    arcs = _aggregate_arcs(keyed, endpoint_keys, templates, is_gold)
    words = sentences.select(inline("words"))
    for end, join_key in zip(_ARC_ENDPOINTS, endpoint_keys, strict=True):
        traits = words.select(
            join_key, struct(*_find_referenced_traits(templates, end)).alias(end)
        ).distinct()
        arcs = lookup(
            arcs,
            materialize(traits, "traits"),
            [join_key],
            "inner",
            salt_by=endpoint_keys,
            store_rows=True,
        )
    return _arcs_to_examples(arcs.drop(*endpoint_keys), templates)


def _find_referenced_traits(templates: Sequence[str], end: str) -> list[str]:
    return sorted(set(re.findall(rf"\b{end}\.(\w+)", " ".join(templates))))


def _traits_key(templates: Sequence[str], end: str) -> Column:
    """Build a join key by hashing the ``traits`` that the templates reference for this arc endpoint.

    Null indicators are included because ``xxhash64`` skips nulls.
    """
    traits = [col(f"traits.{name}") for name in _find_referenced_traits(templates, end)]
    return xxhash64(*traits, *map(isnull, traits)).alias(f"{end}_key")


def _aggregate_arcs(
    arcs: DataFrame,
    endpoint_cols: Sequence[Column | str],
    templates: Sequence[str],
    label: Column,
) -> DataFrame:
    positional_cols = [
        name
        for name in arcs.columns
        if name in re.findall(r"[\w.]+", " ".join(templates))
    ]
    return arcs.groupBy(*endpoint_cols, *positional_cols, label.alias("label")).agg(
        count("*").alias("weight")
    )


def _arcs_to_examples(arcs: DataFrame, templates: Sequence[str]) -> DataFrame:
    return materialize(arcs, "arcs").select(
        hashed_features(templates).alias("features"), "label", "weight"
    )


def _with_positional_features(arcs: DataFrame) -> DataFrame:
    """Add direction, distance, crossed-word counts, and whether the head is the closest of its kind on that side."""

    def count_crossed_words(name: str) -> Column:
        forward_count = f"head.{name}_so_far - head.{name}_here - word.{name}_so_far"
        backward_count = f"word.{name}_so_far - word.{name}_here - head.{name}_so_far"
        return expr(f"least(greatest({forward_count}, {backward_count}, 0), 2)")

    is_closest = """coalesce(if(head.word_num > word.word_num,
        head.previous_alike <= word.word_num, head.next_alike >= word.word_num), true)"""
    return arcs.withColumns(
        {
            "side": expr("int(sign(head.word_num - word.word_num))"),
            "distance": expr(
                "least(int(2 * ln(1 + abs(head.word_num - word.word_num))), 6)"
            ),
            "is_closest": expr(is_closest),
            **{name: count_crossed_words(name) for name in _CROSSED_WORD_CONDITIONS},
        }
    )


def _decode_head_traits(sentence: pa.RecordBatch) -> list[pa.Array]:
    return [sentence["word"].take(best_tree(score_matrix(sentence["head_scores"])))]
