"""Dependency tree analytics: subject-verb-object triples, subtree phrases, word sketches and token depths."""

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    element_at,
    expr,
    flatten,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wordmill.analytics.vocabulary import CONTENT_WORD_TAGS
from wordmill.functions.arrays import group_by_field, let
from wordmill.functions.features import has_feature_item
from wordmill.functions.keys import word_id
from wordmill.functions.trees import climb, ends_of_chains, paths_upward
from wordmill.operators import flat
from wordmill.operators.nested import explode_sentences, parent_indexes, word_at
from wordmill.operators.pairs import crossed_pairs
from wordmill.operators.ranking import top_per_group
from wordmill.runtime.joins import lookup
from wordmill.runtime.storage import materialize

ARGUMENT_RELATIONS = ("nsubj", "nsubj:pass", "obj")

# The (actor, target) dependency relations, keyed by whether the clause is passive.
_ROLES_BY_PASSIVE = {False: ("nsubj", "obj"), True: ("obl:agent", "nsubj:pass")}


def extract_svo_triples(docs: DataFrame) -> DataFrame:
    """Return one row per (actor, verb, target) triple, normalizing passive clauses to active voice.

    Dependents are grouped by verb in one pass per sentence, so cost scales with sentence length and output size.
    """
    words = col("words")

    def to_verb_dependent(word: Column, index: Column) -> Column:
        is_negator = has_feature_item(word.feats, "Polarity=Neg")
        is_relevant = is_negator | word.deprel.isin(*chain(*_ROLES_BY_PASSIVE.values()))
        dependent = struct(
            word.head.alias("verb_num"),
            (index + 1).cast("long").alias("num"),
            word.lemma.alias("lemma"),
            word.deprel.alias("deprel"),
            is_negator.alias("negates"),
        )
        return when((word_at(words, word.head).upos == "VERB") & is_relevant, dependent)

    def build_clauses(dependents: Column) -> Column:
        def filter_by_relation(relation: str) -> Column:
            return F.filter(dependents, lambda word: word.deprel == relation)

        verb_fields = [
            dependents[0].verb_num.cast("long").alias("verb_num"),
            word_at(words, dependents[0].verb_num).lemma.alias("verb_lemma"),
            array_max(dependents.negates).alias("negated"),
        ]
        candidates = [
            struct(
                *verb_fields,
                lit(is_passive).alias("passive"),
                filter_by_relation(actor_rel).alias("actors"),
                filter_by_relation(target_rel).alias("targets"),
            )
            for is_passive, (actor_rel, target_rel) in _ROLES_BY_PASSIVE.items()
        ]
        return F.filter(
            array(*candidates),
            lambda clause: (size(clause.actors) > 0) & (size(clause.targets) > 0),
        )

    by_verb = group_by_field(
        array_compact(transform(words, to_verb_dependent)), "verb_num"
    )
    clause_cols = inline(flatten(transform(by_verb, build_clauses)))
    clauses = explode_sentences(docs).select("doc_id", "sentence_num", clause_cols)
    return crossed_pairs(
        clauses, "actors", "targets", clauses.drop("actors", "targets").columns
    ).selectExpr(
        "doc_id",
        "sentence_num",
        "verb_num",
        "first.num AS actor_num",
        "second.num AS target_num",
        "first.lemma AS actor_lemma",
        "verb_lemma",
        "second.lemma AS target_lemma",
        "passive",
        "negated",
    )


def extract_subtree_phrases(docs: DataFrame) -> DataFrame:
    """Extract the phrase headed by each subject and object: the word and all its descendants.

    Each word is mapped to its nearest argument (itself or an ancestor), then to that argument's ancestor
    arguments. Cost therefore scales with total phrase size, and a cycle is traversed only once.
    """
    words = col("words")

    def is_argument(index: Column) -> Column:
        return get(words, index).deprel.isin(*ARGUMENT_RELATIONS)

    def find_nearest_arguments(parents: Column) -> Column:
        ends = ends_of_chains(
            transform(
                parents, lambda parent, i: when(is_argument(i), i).otherwise(parent)
            )
        )
        return transform(ends, lambda end: when(is_argument(end), end))

    def build_memberships(parents: Column, nearest_arguments: Column) -> Column:
        def build_word_memberships(arguments: Column, index: Column) -> Column:
            word_fields = [
                (index + 1).cast("long").alias("num"),
                get(words, index).form.alias("form"),
            ]
            return transform(
                arguments,
                lambda argument: struct(argument.alias("argument"), *word_fields),
            )

        parent_arguments = transform(
            parents, lambda parent, i: coalesce(get(nearest_arguments, parent), i)
        )
        return flatten(
            array_compact(
                transform(
                    paths_upward(parent_arguments, nearest_arguments),
                    build_word_memberships,
                )
            )
        )

    def build_phrase(members: Column) -> Column:
        return struct(
            (members[0].argument + 1).alias("word_num"),
            get(words, members[0].argument).deprel.alias("relation"),
            size(members).cast("long").alias("n_words"),
            members[0].num.alias("first_num"),
            element_at(members, -1).num.alias("last_num"),
            concat_ws(" ", members.form).alias("phrase"),
        )

    memberships = let(
        parent_indexes(words),
        lambda parents: let(
            find_nearest_arguments(parents), partial(build_memberships, parents)
        ),
    )
    phrases = transform(group_by_field(memberships, "argument"), build_phrase)
    phrase_rows = explode_sentences(docs).select(
        "identifier", "sentence_num", inline(phrases)
    )
    return phrase_rows.select(
        word_id().alias("word_id"),
        "relation",
        "n_words",
        "first_num",
        "last_num",
        "phrase",
    )


def build_word_sketches(
    tokens: DataFrame, limit: int = 5, min_arcs: int = 2
) -> DataFrame:
    """Return the top dependents of each noun and verb per relation, ranked by Dice coefficient (Rychlý, 2008)."""
    arcs = flat.resolve_heads(tokens, ["upos"]).filter(
        col("upos").isin(*CONTENT_WORD_TAGS)
        & expr("head.upos IN ('NOUN', 'VERB') AND head_index != token_index")
        & expr("lemma IS NOT NULL AND head.lemma IS NOT NULL")
    )
    triples = arcs.selectExpr(
        "lower(head.lemma) AS head_lemma", "relation", "lower(lemma) AS dependent_lemma"
    )
    counts = materialize(
        triples.groupBy(triples.columns).agg(count("*").alias("n_arcs")), "arc-counts"
    )
    frequent_arcs = counts.filter(col("n_arcs") >= min_arcs)
    for side in ("head", "dependent"):
        join_keys = [f"{side}_lemma", "relation"]
        marginal_counts = counts.groupBy(*join_keys).agg(
            F.sum("n_arcs").alias(f"n_{side}")
        )
        frequent_arcs = lookup(
            frequent_arcs,
            marginal_counts,
            join_keys,
            salt_by=["head_lemma", "dependent_lemma"],
        )
    scored = frequent_arcs.withColumn(
        "dice", expr("2 * n_arcs / (n_head + n_dependent)")
    )
    ranked = top_per_group(
        scored, ["head_lemma", "relation"], [desc("dice"), "dependent_lemma"], limit
    )
    return ranked.select(
        "head_lemma", "relation", "rank_num", "dependent_lemma", "n_arcs", "dice"
    )


def compute_dependency_depths(tokens: DataFrame) -> DataFrame:
    """Compute each token's ``root_index`` and ``depth``, both null if its head chain has a missing token or cycle."""
    chains = flat.group_into_blocks(tokens, ["head_index"]).map(
        _resolve_chains_within_blocks, _resolve_chains_across_blocks
    )
    return chains.selectExpr(
        "doc_id",
        "bigint(token_index) AS token_index",
        "if(state = 'rooted', bigint(target), NULL) AS root_index",
        "if(state = 'rooted', steps, NULL) AS depth",
    )


def _resolve_chains_within_blocks(blocks: DataFrame) -> DataFrame:
    """Follow each token's head chain within its block, returning the ``target`` reached and the number of ``steps``.

    ``state`` is ``rooted`` if the target is a root, ``open`` if it is outside the block, and ``cycle`` otherwise.
    """
    parents = transform(
        flat.head_slots(), lambda head_slot, slot: coalesce(head_slot, slot)
    )

    def resolve_chains(parent_slots: Column) -> Column:
        def build_chain(token: Column, traversal: Column) -> Column:
            is_terminal = get(parent_slots, traversal.end) == traversal.end
            last_token = get("tokens", traversal.end)
            return struct(
                token.token_index.alias("token_index"),
                traversal.steps.alias("steps"),
                last_token.alias("last"),
                is_terminal.alias("is_top"),
            )

        return zip_with("tokens", climb(parent_slots), build_chain)

    return blocks.select("doc_id", inline(let(parents, resolve_chains))).selectExpr(
        "doc_id",
        "token_index",
        "last.head_index AS target",
        "steps + int(last.head_index != last.token_index) AS steps",
        "CASE WHEN last.head_index = last.token_index THEN 'rooted' WHEN is_top THEN 'open' ELSE 'cycle' END AS state",
    )


def _resolve_chains_across_blocks(split: DataFrame) -> DataFrame:
    """Resolve cross-block chains by pointer doubling, self-joining only the tokens where chains enter a block."""
    chains = materialize(_resolve_chains_within_blocks(split), "chains")
    entry_keys = (
        chains.filter("state = 'open'")
        .selectExpr("doc_id", "target AS token_index")
        .distinct()
    )
    entry_points = materialize(
        chains.join(entry_keys, ["doc_id", "token_index"], "left_semi"), "chain-entries"
    )
    # A chain that is still open after more hops than there are entry points must contain a cycle.
    for _ in range(entry_points.count().bit_length()):
        if entry_points.filter("state = 'open'").isEmpty():
            break
        entry_points = materialize(
            _extend_chains(entry_points, entry_points), "chain-entries"
        )
    return _extend_chains(chains, entry_points)


def _extend_chains(chains: DataFrame, entry_points: DataFrame) -> DataFrame:
    next_hops = entry_points.selectExpr(
        "doc_id", "token_index AS target", "struct(target, steps, state) AS onward"
    )
    extended = lookup(
        chains.filter("state = 'open'"),
        next_hops,
        ["doc_id", "target"],
        salt_by=["token_index"],
    ).selectExpr(
        "doc_id",
        "token_index",
        "onward.target AS target",
        "steps + onward.steps AS steps",
        "coalesce(onward.state, 'missing') AS state",
    )
    return chains.filter("state != 'open'").unionByName(extended)
