"""Graph analytics on entity co-occurrence and adjective coordination networks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    get,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    transform,
)

from wordmill.functions.arrays import map_with_touching_spans
from wordmill.operators import nested
from wordmill.operators.entities import NAME_TYPES
from wordmill.operators.graph import (
    to_directed_edges,
    connected_components,
    iterate_scores,
)
from wordmill.operators.pairs import ordered_pairs
from wordmill.runtime.joins import lookup
from wordmill.runtime.storage import materialize


def extract_sentence_names(docs: DataFrame) -> DataFrame:
    """Return the sorted, distinct ``names`` of each sentence with at least two people, organisations or places."""

    def locate_mention(mention: Column, chunks: Column) -> Column:
        matching = F.filter(
            chunks,
            lambda chunk: array_contains(chunk.words.start_char, mention.start_char),
        )
        return struct(
            get(matching, 0).sentence_num.alias("sentence_num"),
            mention.entity.alias("entity"),
        )

    return (
        docs.select(
            "doc_id",
            inline(
                map_with_touching_spans(
                    nested.mention_array(NAME_TYPES),
                    nested.part_spans(),
                    locate_mention,
                )
            ),
        )
        .filter("sentence_num IS NOT NULL")
        .groupBy("doc_id", "sentence_num")
        .agg(sort_array(collect_set("entity")).alias("names"))
        .filter("size(names) > 1")
    )


def count_cooccurrences(sentences: DataFrame) -> DataFrame:
    """Count the sentences and documents for each co-occurring entity pair in :func:`extract_sentence_names` output."""
    return (
        ordered_pairs(sentences, "names", ["doc_id", "sentence_num"])
        .groupBy(col("first").alias("entity_a"), col("second").alias("entity_b"))
        .agg(
            count("*").alias("n_sentences"),
            count_distinct("doc_id").alias("n_documents"),
        )
    )


def _compute_node_strengths(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("source").alias("node")).agg(
        count("*").alias("n_links"), F.sum("weight").alias("strength")
    )


def _normalize_edge_weights(
    edges: DataFrame, nodes: DataFrame, endpoint_col: str
) -> DataFrame:
    strengths = nodes.selectExpr(f"node AS {endpoint_col}", "strength")
    joined = lookup(
        edges, strengths, [endpoint_col], "inner", salt_by=["source", "target"]
    )
    return joined.selectExpr("source", "target", "weight / strength AS weight")


def pagerank(
    pairs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over the output of :func:`count_cooccurrences`. The scores sum to 1."""
    edges = pairs.selectExpr(
        "entity_a AS source", "entity_b AS target", "n_sentences AS weight"
    )
    directed_edges = to_directed_edges(materialize(edges, "edges"))
    nodes = materialize(_compute_node_strengths(directed_edges), "nodes")
    n_nodes = max(nodes.count(), 1)
    transitions = _normalize_edge_weights(directed_edges, nodes, "source").withColumn(
        "weight", col("weight") * damping
    )
    initial_scores = nodes.withColumns(
        {"score": lit(1 / n_nodes), "base": lit((1 - damping) / n_nodes)}
    )
    scores = iterate_scores(initial_scores, transitions, iterations).join(nodes, "node")
    return scores.selectExpr("node AS entity", "n_links AS n_neighbours", "score")


def components(sentences: DataFrame) -> DataFrame:
    """Find the connected components of the co-occurrence graph, labelling each with its minimum entity name.

    Linking each sentence's ``names`` to the first one gives the same connectivity as generating all pairs.
    """
    star_edges = sentences.selectExpr(
        "names[0] AS source", "explode(slice(names, 2, size(names))) AS target"
    )
    labels = connected_components(materialize(star_edges.distinct(), "edges"))
    clusters = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    assignments = lookup(labels, clusters, ["label"], salt_by=["node"])
    return assignments.selectExpr("node AS entity", "component", "component_size")


def propagate_polarity(
    docs: DataFrame, lexicon: DataFrame, iterations: int = 10
) -> DataFrame:
    """Propagate lexicon polarities to coordinated adjectives (based on Hatzivassiloglou and McKeown, 1997).

    Seed words from the lexicon keep their score. Each iteration sets every other word's score to the weighted
    mean of its neighbours' scores.
    """
    words = col("words")
    conjuncts = F.filter(
        words,
        lambda word: (word.deprel == "conj")
        & (word.upos == "ADJ")
        & (nested.word_at(words, word.head).upos == "ADJ"),
    )

    def to_node(word: Column) -> Column:
        return struct("lang", lower(word.form).alias("form"))

    def to_edge(word: Column) -> Column:
        return struct(
            to_node(word).alias("source"),
            to_node(nested.word_at(words, word.head)).alias("target"),
        )

    pairs = (
        nested.explode_sentences(docs)
        .select(inline(transform(conjuncts, to_edge)))
        .filter("source != target")
    )
    edges = materialize(
        to_directed_edges(pairs)
        .groupBy("source", "target")
        .agg(count("*").alias("weight")),
        "edges",
    )
    seeds = lexicon.selectExpr(
        "struct(lang, form) AS node", "score AS listed_score"
    ).distinct()
    nodes = materialize(
        _compute_node_strengths(edges).join(seeds, "node", "left"), "nodes"
    )

    seed_score = expr("double(coalesce(listed_score, 0))")
    edges_to_unseeded = _normalize_edge_weights(
        edges, nodes.filter("listed_score IS NULL"), "target"
    )
    scores = iterate_scores(
        nodes.withColumns({"score": seed_score, "base": seed_score}),
        edges_to_unseeded,
        iterations,
    )
    return scores.join(nodes, "node").selectExpr(
        "node.lang", "node.form", "listed_score IS NOT NULL AS is_listed", "score"
    )
