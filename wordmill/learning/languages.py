"""Language detection using one character n-gram model per language."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sha2,
)

from wordmill.learning.characters import (
    iter_bounded_slices,
    encode_code_points,
    sum_ranges,
)
from wordmill.learning.learners import Stored
from wordmill.learning.retokenize import detokenize
from wordmill.operators.documents import UNDETERMINED_LANGUAGE, clean_documents
from wordmill.runtime.joins import partition_by
from wordmill.runtime.session import ship_package

# The fit score is about 0.1 or higher for text in a known language, and close to 0 for an unknown script.
DEFAULT_MIN_FIT = 0.01

_NGRAM_ORDER = 4
_N_SLOTS, _BASE = 262_139, 104_729
_ALPHABET_SIZE = 1 << 16
# Assumed fraction of names and loanwords. Prevents a single word from dominating the prediction.
_FOREIGN_SHARE = 0.05
# Scores are summed in fixed point, so a text's total does not depend on the other texts in the batch.
_FIXED_POINT_UNIT = 1e-6

# URLs, handles and hashtags are matched outside the capture group so they are not extracted as words.
_WORD_PATTERN = r"(?:https?://|[@#])[^\t-\r\p{Z}]*+|([\p{L}\p{M}]++)"


@dataclass(frozen=True)
class LanguageDetector(Stored):
    """Per-language character n-gram models of lower-cased words, with Witten-Bell (1991) interpolation.

    A character's probability is the ``share`` of the ``gram`` ending at that character, plus the context's backoff
    weight (``escape``) times the lower-order probability. The ``grams`` are broadcast to executors as hash tables
    of 2 MiB per language.
    """

    grams: DataFrame
    min_fit: float = DEFAULT_MIN_FIT

    @classmethod
    def train(cls, treebank: DataFrame) -> Self:
        forms = treebank.select(
            "lang", explode(_extract_words(concat_ws(" ", "words.form"))).alias("form")
        )
        ngram_counts = (
            forms.groupBy("lang", "form")
            .count()
            .selectExpr("*", f"space({_NGRAM_ORDER - 1}) || form || ' ' AS padded")
            .selectExpr("*", "explode(sequence(0, length(form))) AS at")
            .selectExpr("*", f"explode(sequence(1, {_NGRAM_ORDER})) AS n")
            .groupBy(
                "lang", expr(f"substr(padded, at + {_NGRAM_ORDER + 1} - n, n) AS gram")
            )
            .agg(F.sum("count").alias("count"))
            .withColumn("context", expr("left(gram, length(gram) - 1)"))
        )
        contexts = ngram_counts.groupBy("lang", "context").agg(
            expr("count(*) AS n_kinds"), expr("sum(count + 1) AS mass")
        )
        shares = ngram_counts.join(contexts, ["lang", "context"]).selectExpr(
            "lang", "gram", "count / mass AS share"
        )
        escapes = contexts.selectExpr(
            "lang", "context AS gram", "n_kinds / mass AS escape"
        )
        return cls(shares.unionByName(escapes, allowMissingColumns=True))

    def language_of(self, text: Column) -> Column:
        """Predict the most likely training language for a whole text.

        Returns ``und`` if that language's fit score is below ``min_fit`` or the text shares no letter with the
        training data. The fit score is the per-character probability averaged over words. Ties are broken by
        taking the first language in code point order.
        """
        broadcast_tables = self._shared_tables
        min_fit = self.min_fit

        @arrow_udf("string")
        def detect(texts: pa.Array) -> pa.Array:
            row_slices = iter_bounded_slices(texts.value_lengths())
            return pa.concat_arrays(
                [
                    broadcast_tables.value.detect(texts[rows], min_fit)
                    for rows in row_slices
                ]
            )

        # Mark as nondeterministic so Spark does not copy the UDF into filters inferred from later joins on language.
        return detect.asNondeterministic()(_extract_words(coalesce(text, lit(""))))

    def label(self, documents: DataFrame) -> DataFrame:
        """Overwrite each document's ``lang`` with the detected language and add ``text_sha256``."""
        labels = {
            "lang": self.language_of(col("text")),
            "text_sha256": sha2("text", 256),
        }
        return partition_by(documents, "doc_key").withColumns(labels)

    def clean_and_label(self, df: DataFrame) -> DataFrame:
        """Clean source rows into documents and label them as :meth:`label` does.

        Spark loses partitioning information when rows pass through Python. Detecting the language before
        deduplication avoids a second shuffle ahead of annotation.
        """
        return clean_documents(df, self.language_of(col("text"))).withColumn(
            "text_sha256", sha2("text", 256)
        )

    def scores(self, treebank: DataFrame) -> dict[str, float]:
        """Return the sentence-level detection accuracy for each language in a treebank."""
        predictions = treebank.select(
            "lang", self.language_of(detokenize(col("words"))).alias("detected")
        )
        return dict(
            sorted(
                predictions.groupBy("lang")
                .agg(expr("avg(int(detected = lang))"))
                .collect()
            )
        )

    @cached_property
    def _shared_tables(self) -> Broadcast:
        spark = self.grams.sparkSession
        ngram_hash = lit(0).cast("long")
        for n in range(1, _NGRAM_ORDER + 1):
            ngram_hash += expr(
                f"if(length(gram) < {n}, 0L, ascii(right(gram, {n})))"
            ) * pow(_BASE, n, _N_SLOTS)
        letters = (
            self.grams.filter(col("gram").rlike(r"\A\p{L}\z"))
            .select(F.ascii("gram"))
            .distinct()
            .toArrow()
        )
        entries = self.grams.groupBy("lang", (ngram_hash % _N_SLOTS).alias("slot"))
        entries = entries.agg(
            expr("coalesce(max(share), 0) AS share"),
            expr("coalesce(min(escape), 1) AS escape"),
        )
        ship_package(spark)
        return spark.sparkContext.broadcast(
            _HashTables(entries.toArrow(), letters[0].to_numpy())
        )


class _HashTables:
    def __init__(self, entries: pa.Table, letters: np.ndarray):
        languages, lang_indices = np.unique(
            entries["lang"].to_numpy(), return_inverse=True
        )
        self.languages = languages.tolist() or [UNDETERMINED_LANGUAGE]
        self.letters = letters
        self.shares, self.escapes = (
            np.full((_N_SLOTS, len(self.languages)), fill, np.float32)
            for fill in (0, 1)
        )
        self.shares[entries["slot"].to_numpy(), lang_indices] = entries[
            "share"
        ].to_numpy()
        self.escapes[entries["slot"].to_numpy(), lang_indices] = entries[
            "escape"
        ].to_numpy()

    def detect(self, texts: pa.ListArray, min_fit: float) -> pa.Array:
        """Detect the language of each tokenized text, scoring each distinct word only once."""
        words = texts.flatten().dictionary_encode()
        n_words = texts.value_lengths().to_numpy()
        log_scores, fit, n_letters = (
            sum_ranges(
                per_word[words.indices.to_numpy()],
                np.cumsum(n_words) - n_words,
                np.cumsum(n_words),
            )
            for per_word in self._score(words.dictionary.to_pylist())
        )
        best = log_scores.argmax(axis=1)
        is_match = (n_letters > 0) & (
            fit[np.arange(len(texts)), best] * _FIXED_POINT_UNIT >= min_fit * n_words
        )
        return pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
            np.where(is_match, best, len(self.languages))
        )

    def _score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's smoothed log score and fit score per language, and its count of known letters."""
        codes, starts = encode_code_points(words, _NGRAM_ORDER - 1)
        ends = starts + np.fromiter(map(len, words), np.int64, len(words)) + 1
        probability = 1 / _ALPHABET_SIZE
        slots = np.zeros(len(codes), np.int64)
        for n in range(1, _NGRAM_ORDER + 1):
            context_slots = np.roll(slots, 1)
            slots = (
                slots + np.roll(codes, n - 1).astype(np.int64) * pow(_BASE, n, _N_SLOTS)
            ) % _N_SLOTS
            probability = self.shares[slots] + self.escapes[context_slots] * probability
        log_likelihood = (
            sum_ranges(_to_fixed_point(np.log(probability)), starts, ends)
            * _FIXED_POINT_UNIT
        )
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        log_scores = np.log(
            likelihood + _FOREIGN_SHARE * likelihood.mean(axis=1, keepdims=True)
        )
        fit = np.exp(log_likelihood / (ends - starts)[:, None])
        return (
            _to_fixed_point(log_scores),
            _to_fixed_point(fit),
            sum_ranges(np.isin(codes, self.letters), starts, ends),
        )


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _FIXED_POINT_UNIT).astype(np.int64)


def _extract_words(text: Column) -> Column:
    return array_remove(regexp_extract_all(lower(text), lit(_WORD_PATTERN), 1), "")
