"""Align entity spans with dependency trees to derive BIO tags, grammatical roles and dependency paths.

Spans and words are aligned by character offset within each document row, which avoids a range join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_sort,
    col,
    concat,
    count,
    count_distinct,
    element_at,
    expr,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from wordmill.functions.arrays import (
    chunk_array,
    group_by_field,
    let,
    map_with_touching_spans,
)
from wordmill.functions.features import feature_value
from wordmill.functions.keys import word_id
from wordmill.functions.trees import paths_upward
from wordmill.operators import nested
from wordmill.operators.entities import NAME_TYPES
from wordmill.operators.pairs import ordered_pairs

_NO_POSITION = 2**31 - 1

# Sentences with more entities than this are split into chunks before words are matched to entities.
_SMALL_ENTITY_COUNT = 16


def flatten_word_annotations(docs: DataFrame) -> DataFrame:
    """Return one row per word with its tags, dependency arc, Number and Tense features, and BIO ``entity_tag``."""
    sorted_entities = array_sort(
        "entities", lambda left, right: left.start_char - right.start_char
    )
    tagged = docs.withColumn("sentences", let(sorted_entities, _with_entity_tags))
    feats = col("feats")
    return nested.explode_arcs(tagged).select(
        word_id().alias("word_id"),
        "word",
        "lemma",
        "upos",
        "relation",
        word_id("head_num").alias("head_id"),
        col("head.upos").alias("head_upos"),
        feature_value(feats, "Number").alias("features_Number"),
        feature_value(feats, "Tense").alias("features_Tense"),
        "entity_tag",
    )


def _with_entity_tags(entities: Column) -> Column:
    """Add an ``entity_tag`` to each word in the document's sentences. ``entities`` must be sorted by start offset."""
    indexed_entities = transform(
        entities, lambda entity, index: entity.withField("index", index)
    )

    def match_span(span: Column, candidates: Column) -> Column:
        return transform(
            span.words,
            lambda word: get(
                F.filter(
                    candidates, lambda entity: nested.is_within_span(word, entity)
                ),
                0,
            )["index"],
        )

    def match_sentence(sentence: Column, candidates: Column) -> Column:
        by_chunk = flatten(
            map_with_touching_spans(
                transform(chunk_array(sentence.words), nested.span_of),
                candidates,
                match_span,
            )
        )
        return when(
            size(candidates) <= _SMALL_ENTITY_COUNT, match_span(sentence, candidates)
        ).otherwise(by_chunk)

    def build_match(
        entity_index: Column, sentence_index: Column, word_index: Column
    ) -> Column:
        return struct(
            entity_index.alias("owner"),
            sentence_index.alias("sentence"),
            word_index.alias("word"),
        )

    def find_first_matches(entity_indexes: Column) -> Column:
        """Return exactly one match per entity, in entity order: its first word, or a placeholder if it has none."""
        matches = transform(
            entity_indexes,
            lambda row, i: transform(
                row,
                lambda entity_index, j: when(
                    entity_index >= 0, build_match(entity_index, i, j)
                ),
            ),
        )
        placeholders = transform(
            entities,
            lambda _, index: build_match(index, lit(_NO_POSITION), lit(_NO_POSITION)),
        )
        by_entity = group_by_field(
            concat(array_compact(flatten(matches)), placeholders), "owner"
        )
        return transform(by_entity, lambda entity_matches: entity_matches[0])

    def tag_sentences(entity_indexes: Column, first_matches: Column) -> Column:
        def get_bio_tag(sentence_index: Column, word_index: Column) -> Column:
            entity_index = get(get(entity_indexes, sentence_index), word_index)
            prefix = when(
                get(first_matches, entity_index)
                == build_match(entity_index, sentence_index, word_index),
                "B-",
            ).otherwise("I-")
            return when(entity_index.isNull(), "O").otherwise(
                concat(prefix, get(entities, entity_index).entity_type)
            )

        return transform(
            "sentences",
            lambda words, i: transform(
                words, lambda word, j: word.withField("entity_tag", get_bio_tag(i, j))
            ),
        )

    return let(
        map_with_touching_spans(
            nested.sentence_spans(), indexed_entities, match_sentence
        ),
        lambda entity_indexes: let(
            find_first_matches(entity_indexes),
            lambda first_matches: tag_sentences(entity_indexes, first_matches),
        ),
    )


def count_entity_roles(docs: DataFrame) -> DataFrame:
    """Count mentions of each person or organisation by governing verb and dependency relation.

    A mention takes the role of its *anchor*: its first word whose head is not another word in the mention.
    """

    def find_anchors(chunk: Column, mention: Column) -> Column:
        sentence = element_at("sentences", chunk.sentence_num)

        def is_anchor(word: Column, index: Column) -> Column:
            head_in_mention = nested.is_within_span(
                nested.word_at(sentence, word.head), mention
            ).eqNullSafe(True)
            return nested.is_within_span(word, mention) & (
                (word.head == chunk.first_num + index) | ~head_in_mention
            )

        def to_role(anchor: Column) -> Column:
            return struct(
                anchor.deprel.alias("relation"),
                nested.word_at(sentence, anchor.head).alias("head"),
            )

        return transform(F.filter(chunk.words, is_anchor), to_role)

    def resolve_role(mention: Column, chunks: Column) -> Column:
        anchors = flatten(transform(chunks, lambda chunk: find_anchors(chunk, mention)))
        return struct(mention.entity.alias("entity"), get(anchors, 0).alias("anchor"))

    roles = map_with_touching_spans(
        nested.mention_array(["PERSON", "ORG"]), nested.part_spans(), resolve_role
    )
    return (
        docs.select("doc_id", inline(roles))
        .filter("anchor.head.upos = 'VERB' AND anchor.head.lemma IS NOT NULL")
        .groupBy(
            "entity", "anchor.relation", expr("lower(anchor.head.lemma) AS verb_lemma")
        )
        .agg(
            count("*").alias("n_mentions"),
            count_distinct("doc_id").alias("n_documents"),
        )
    )


def find_dependency_paths(docs: DataFrame) -> DataFrame:
    """Find the dependency path and lowest common ancestor for each pair of name mentions in a sentence.

    Sentences that are not valid trees are skipped. Each mention's path to the root is computed once; the shared
    suffix of two paths starts at their lowest common ancestor.
    """

    def build_root_paths(sentence: Column, mentions: Column) -> Column:
        words = sentence.words

        def to_node(index: Column) -> Column:
            word = get(words, index)
            return struct(
                (index + 1).alias("num"),
                word.lemma.alias("lemma"),
                word.deprel.alias("deprel"),
            )

        indexes = sequence(lit(0), size(words) - 1)
        start_indexes = let(
            mentions.start_char,
            lambda offsets: F.filter(
                indexes,
                lambda index: array_contains(offsets, get(words, index).start_char),
            ),
        )
        paths = transform(
            paths_upward(nested.parent_indexes(words), start_indexes),
            lambda path: transform(path, to_node),
        )
        is_eligible = (
            (size(mentions) > 0)
            & (size(start_indexes) > 1)
            & nested.check_tree(words).is_tree
        )
        return struct(
            sentence.sentence_num.cast("long").alias("sentence_num"),
            when(is_eligible, paths).alias("routes"),
        )

    root_paths = map_with_touching_spans(
        nested.sentence_spans(), nested.filter_entities(NAME_TYPES), build_root_paths
    )
    sentences = docs.select("doc_id", inline(root_paths)).filter("routes IS NOT NULL")
    pairs = ordered_pairs(sentences, "routes", ["doc_id", "sentence_num"])
    return pairs.withColumn(
        "n_shared", expr("size(array_intersect(first.num, second.num))")
    ).selectExpr(
        "doc_id",
        "sentence_num",
        "bigint(first[0].num) AS first_num",
        "bigint(second[0].num) AS second_num",
        "bigint(element_at(first, -n_shared).num) AS meeting_num",
        "element_at(first, -n_shared).lemma AS meeting_lemma",
        "bigint(size(first) + size(second) - 2 * n_shared) AS n_arcs",
        "concat_ws('>', slice(first.deprel, 1, size(first) - n_shared)) AS first_path",
        "concat_ws('>', slice(second.deprel, 1, size(second) - n_shared)) AS second_path",
    )
