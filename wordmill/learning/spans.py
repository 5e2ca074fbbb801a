"""Models for named entity recognition and sentence boundary detection."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lag,
    lit,
    posexplode,
    size,
    when,
)

from wordmill.functions.text import SPACE
from wordmill.learning.features import (
    WORD_KEY,
    feature_array,
    sentence_window,
    nearest_non_null,
    with_forms,
    with_neighbours,
)
from wordmill.learning.learners import Classifier, LearnedModel
from wordmill.operators.segment import (
    number_sentences,
    split_chunks,
    explode_chunk_tokens,
)
from wordmill.runtime.storage import materialize

# Passages are partitioned into blocks of this many sentence IDs or words, so a large one is spread across tasks.
PASSAGE_BLOCK_SIZE = 4000


@dataclass(frozen=True)
class EntityRecognizer(LearnedModel):
    """Predicts ``entity_tag`` in BIO format.

    Each word's features include the boundaries of its run of capitalised words, so the words of a name agree on the
    entity type. An I tag that does not continue a mention becomes a B tag, and a mention takes its first word's type.
    """

    classifier: Classifier

    inputs = (*WORD_KEY, "lang", "word")
    targets = ("entity_tag",)

    _TEMPLATES = (
        "form",
        "form, place",
        "shape, place",
        "shape, place, right(form, 2)",
        "shape, place, right(form, 1)",
        "lang, shape, right(form, 3)",
        "lang, shape, string(word_num = 1)",
        "shape, before1.form",
        "shape, after1.form",
        "shape, after2.form",
        "shape, before1.shape, '|', after1.shape",
        "shape, before1.shape, '|', right(before1.form, 2)",
        # Treat numbers of any length the same, so amounts and times are recognized from their context.
        "left(shape, 1), before1.form",
        "left(shape, 1), after1.form",
        "left(shape, 1), left(before1.shape, 1), '|', left(before2.shape, 1)",
        "left(shape, 1), left(after1.shape, 1), '|', left(after2.shape, 1)",
        "place, run_last",
        "place, run_opener",
    )

    @classmethod
    def train(cls, examples: DataFrame) -> Self:
        return cls(
            Classifier.train(
                cls._describe(examples).select(
                    "features", col("entity_tag").alias("label")
                )
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        predictions = self.classifier.predict(self._describe(df), "guess")
        previous_is_outside = lag("guess", 1, "O").over(sentence_window()) == "O"
        flagged = predictions.withColumn(
            "begins", col("guess").startswith("B-") | previous_is_outside
        )
        mention_type = nearest_non_null("lag", "if(begins, substr(guess, 3), NULL)")
        tag = (
            when(col("guess") == "O", "O")
            .when(col("begins"), expr("'B-' || substr(guess, 3)"))
            .otherwise(concat(lit("I-"), mention_type))
        )
        return flagged.select(*df.columns, tag.alias("entity_tag"))

    def metrics(self, predictions: DataFrame) -> DataFrame:
        span_dfs = [
            extract_bio_spans(predictions, tag_col)
            for tag_col in ("entity_tag", "gold.entity_tag")
        ]
        span_counts = (
            span_dfs[0]
            .union(span_dfs[1])
            .groupBy("doc_key", "sentence_num", "first_num", "last_num", "type")
            .count()
        )
        return span_counts.selectExpr(
            "try_divide(2 * count_if(count = 2), sum(count)) AS mention_f1"
        )

    @classmethod
    def _describe(cls, words: DataFrame) -> DataFrame:
        def is_capitalised(shape_col: str) -> str:
            return f"coalesce(startswith({shape_col}, 'X'), false)"

        current_is_cap, previous_is_cap, next_is_cap = map(
            is_capitalised, ("shape", "before1.shape", "after1.shape")
        )
        run_end_form = f"if({next_is_cap}, NULL, form)"
        return (
            with_neighbours(with_forms(words), ["form", "shape"], reach=2)
            .withColumns(
                {
                    "place": expr(
                        f"concat(int({previous_is_cap}), int({current_is_cap}), int({next_is_cap}))"
                    ),
                    "run_last": when(
                        expr(current_is_cap),
                        coalesce(
                            expr(run_end_form), nearest_non_null("lead", run_end_form)
                        ),
                    ),
                    "run_opener": when(
                        expr(current_is_cap),
                        nearest_non_null("lag", f"if({current_is_cap}, NULL, form)"),
                    ),
                }
            )
            .withColumn("features", feature_array(cls._TEMPLATES))
        )


def extract_bio_spans(words: DataFrame, tag_col: str, *extra_aggs: Column) -> DataFrame:
    """Return one row per BIO mention with its sentence key, ``first_num, last_num, type`` and any ``extra_aggs``."""
    cumulative_window = sentence_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_num = F.max(expr(f"if(startswith({tag_col}, 'I-'), NULL, word_num)")).over(
        cumulative_window
    )
    return (
        words.withColumn("first_num", first_num)
        .filter(f"{tag_col} != 'O'")
        .groupBy("doc_key", "sentence_num", "first_num")
        .agg(
            F.max("word_num").alias("last_num"),
            expr(f"substr(min_by({tag_col}, word_num), 3) AS type"),
            *extra_aggs,
        )
    )


def explode_passage_words(
    treebank: DataFrame, block: int = PASSAGE_BLOCK_SIZE
) -> DataFrame:
    """Explode a treebank into one row per word, with a passage-level ``token_num`` and a ``starts_sentence`` flag."""
    passage_key = ["passage_id", "fold"]
    sentences = treebank.withColumns(
        {"block": expr(f"sentence_id div {block}"), "n_words": size("words")}
    )

    def count_preceding_words(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("n_words").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("n_words")

    blocks = sentences.groupBy(*passage_key, "block").agg(
        F.sum("n_words").alias("n_words")
    )
    block_offsets = blocks.select(
        *passage_key,
        "block",
        count_preceding_words(passage_key, "block").alias("block_offset"),
    )
    sentences_with_offsets = sentences.join(
        block_offsets, [*passage_key, "block"]
    ).withColumn(
        "offset",
        col("block_offset")
        + count_preceding_words([*passage_key, "block"], "sentence_id"),
    )
    return sentences_with_offsets.select(
        *passage_key, "offset", posexplode("words").alias("index", "found")
    ).selectExpr(
        *passage_key,
        "offset + index + 1 AS token_num",
        "found.form AS word",
        "found.space_after",
        "index = 0 AS starts_sentence",
    )


@dataclass(frozen=True)
class SentenceSplitter(LearnedModel):
    """Predicts ``starts_sentence`` from surrounding words and whitespace (based on Reynar and Ratnaparkhi, 1997)."""

    classifier: Classifier

    inputs = ("passage_id", "token_num", "word", "space_after")
    targets = ("starts_sentence",)

    _REACH = 2
    _TEMPLATES = (
        "shape",
        "word",
        "before1.form, string(before1.space_after)",
        "shape, string(space_after), before1.shape, string(before1.space_after)",
        "shape, before1.form",
        "shape, before1.shape, before2.shape, string(before2.space_after)",
        "shape, right(form, 2)",
        "shape, right(form, 4)",
        "shape, right(before1.form, 2)",
        "shape, after1.form",
        "shape, after1.shape, right(after1.form, 2)",
        "shape, after1.shape, right(after2.form, 2)",
    )

    @classmethod
    def train(cls, examples: DataFrame) -> Self:
        return cls(
            Classifier.train(
                cls._describe(examples).selectExpr(
                    "features", "string(starts_sentence) AS label"
                )
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        predictions = self.classifier.predict(self._describe(df), "guess")
        return predictions.select(
            *df.columns, expr("token_num = 1 OR guess = 'true' AS starts_sentence")
        )

    def segment(self, documents: DataFrame) -> DataFrame:
        """Tokenize raw documents and number the words by predicted sentence. A newline always starts a sentence."""
        tokens = explode_chunk_tokens(split_chunks(documents, context=(0, 1)))
        space_after = coalesce(
            expr("get(context, piece_index + 1)").rlike(rf"\A{SPACE}"), lit(True)
        )
        return self.split(
            tokens.withColumn("space_after", space_after).drop(
                "context", "context_start", "piece_index"
            )
        )

    def split(self, tokens: DataFrame) -> DataFrame:
        """Like :meth:`segment`, but for pre-tokenized input with a ``space_after`` column."""
        predictions = self.predict(tokens.withColumn("passage_id", col("doc_key")))
        flagged = predictions.withColumn(
            "opens_sentence", col("starts_sentence") | col("piece").contains("\n")
        )
        return number_sentences(
            materialize(
                flagged.drop("passage_id", "space_after", "starts_sentence"), "tokens"
            )
        )

    def metrics(self, predictions: DataFrame) -> DataFrame:
        return predictions.filter("token_num > 1").selectExpr(
            "try_divide(2 * count_if(starts_sentence AND gold.starts_sentence),"
            " count_if(starts_sentence) + count_if(gold.starts_sentence)) AS start_f1"
        )

    @classmethod
    def _describe(cls, words: DataFrame) -> DataFrame:
        # Replicate words near a block boundary into the adjacent block, where they serve only as context.
        block_bounds = ", ".join(
            f"(token_num + {offset}) div {PASSAGE_BLOCK_SIZE}"
            for offset in (-cls._REACH, cls._REACH)
        )
        replicated = with_forms(words).withColumn(
            "block", expr(f"explode(sequence({block_bounds}))")
        )
        block_window = Window.partitionBy("passage_id", "block").orderBy("token_num")
        return (
            with_neighbours(
                replicated, ["form", "shape", "space_after"], cls._REACH, block_window
            )
            .filter(f"block = token_num div {PASSAGE_BLOCK_SIZE}")
            .withColumn("features", feature_array(cls._TEMPLATES))
        )
