"""Learned word boundaries that tokenize ``Mr.``, ``n’t``, URLs and times the way a treebank does."""

import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    posexplode_outer,
    struct,
)

from wordmill.functions.text import strip_leading_space
from wordmill.learning.characters import (
    iter_bounded_slices,
    encode_code_points,
    sum_ranges,
    translate_code_points,
)
from wordmill.learning.heldout import (
    compute_match_scores,
    build_passage_documents,
    gold_words_with_offsets,
)
from wordmill.learning.learners import Classifier, Stored
from wordmill.learning.spans import PASSAGE_BLOCK_SIZE
from wordmill.operators import segment
from wordmill.runtime.joins import partition_by
from wordmill.runtime.session import ship_package
from wordmill.runtime.storage import materialize

_SLOT_BITS = 21
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Each feature of a candidate boundary hashes several windows. A window names a view of the text and the number of
# characters to read before and after the boundary. "openings" is the prefix of the current whitespace-delimited chunk.
_TEMPLATES = (
    (),
    *(
        (("kinds", *extent),)
        for extent in ((1, 1), (2, 1), (1, 2), (2, 2), (3, 3), (5, 2))
    ),
    *(
        (("letters", *extent),)
        for extent in ((1, 1), (0, 2), (1, 2), (0, 3), (2, 1), (3, 1), (4, 1), (5, 1))
    ),
    *((("letters", *extent), ("kinds", 2, 2)) for extent in ((1, 0), (0, 1))),
    *((("letters", *extent), ("kinds", 1, 1)) for extent in ((1, 0), (0, 1))),
    *((("letters", *extent), ("languages", 0, 1)) for extent in ((2, 1), (3, 1))),
    (("openings", 0, 1),),
    (("openings", 0, 1), ("kinds", 0, 2)),
)
_MARGIN = max(max(extent) for template in _TEMPLATES for _, *extent in template)

_WORD_SCHEMA = "piece: string, start_char: long, end_char: long, space_after: boolean, sentence_num: long, word_num: long"


@dataclass(frozen=True)
class Tokenizer(Stored):
    """Predicts whether each position between two non-whitespace characters is a word boundary.

    The model learns corrections to the rule-based :func:`wordmill.operators.segment.tokenize`, so unfamiliar text,
    such as another script, falls back to that rule. The rule is overridden where the feature ``weights``, indexed by
    hash ``slot``, plus the ``bias`` sum to more than 0. The weights take 8 MiB regardless of the training data.
    """

    weights: DataFrame
    bias: float

    @classmethod
    def train(cls, treebank: DataFrame) -> Self:
        """Train on a treebank's passages, aggregating candidates with identical features into one weighted example."""
        spark = treebank.sparkSession
        ship_package(spark)
        blocks = treebank.withColumn(
            "passage_id",
            expr(f"xxhash64(passage_id, sentence_id div {PASSAGE_BLOCK_SIZE})"),
        )
        ends = (
            gold_words_with_offsets(blocks)
            .groupBy("doc_key")
            .agg(collect_list("end_char").alias("ends"))
        )
        passages = partition_by(build_passage_documents(blocks), "doc_key").join(
            ends, "doc_key"
        )
        samples = passages.mapInArrow(
            _generate_examples, "features array<int>, overruled boolean"
        )
        examples = samples.groupBy("features", expr("string(overruled) AS label")).agg(
            count("*").alias("weight")
        )
        examples = materialize(examples, "borders")
        slots = examples.select(explode("features").alias("slot")).distinct()
        if examples.select("label").distinct().count() < 2:
            return cls(slots.withColumn("weight", lit(0.0)), 0.0)

        # The classifier is linear, so a feature's weight is its score alone minus the score of an empty feature set.
        classifier = Classifier.train(
            examples, iterations=25, prior_strength=0.1, n_features=2**17
        )
        baseline = classifier.with_probabilities(
            spark.range(1).selectExpr("cast(array() AS array<int>) AS features")
        )
        bias = baseline.select(classifier.log_odds()).first()[0]
        slot_scores = classifier.with_probabilities(
            slots.withColumn("features", array("slot"))
        )
        return cls(
            slot_scores.select("slot", (classifier.log_odds() - bias).alias("weight")),
            bias,
        )

    def segment(self, documents: DataFrame) -> DataFrame:
        """Tokenize documents into words with ``space_after`` and the ``segment_words`` columns that taggers expect.

        Words are substrings that cover all non-whitespace characters and depend only on their document's text and
        ``lang``. Sentence splitting follows ``split_sentences`` but needs no abbreviation list, since abbreviations
        keep their period. Each text is split and numbered within its partition, so words are never sorted or shuffled.
        """
        weights = self._shared_weights

        @arrow_udf(f"array<struct<{_WORD_SCHEMA}>>")
        def tokenize(texts: pa.Array, languages: pa.Array) -> pa.Array:
            parts = iter_bounded_slices(pc.binary_length(texts))
            return pa.concat_arrays(
                [
                    _BoundaryCandidates(texts[part], languages[part]).words(
                        weights.value
                    )
                    for part in parts
                ]
            )

        tokens = tokenize(coalesce(make_valid_utf8("text"), lit("")), "lang")
        # With an inner explode, Spark would insert a filter for empty arrays and evaluate the UDF a second time.
        words = partition_by(documents, "doc_key").select(
            "*", posexplode_outer(tokens).alias("index", "found")
        )
        words = words.filter("index IS NOT NULL").selectExpr(
            "*", "index + 1L AS token_num", "found.*"
        )
        derived_cols = {
            "word": strip_leading_space(col("piece")),
            "opens_sentence": expr("word_num = 1"),
        }
        return words.withColumns(derived_cols).drop("text", "index", "found")

    def scores(self, treebank: DataFrame) -> dict[str, dict[str, float | None]]:
        """Return ``precision, recall, f1`` of the ``learned`` and ``rule`` tokenizers against the gold spans."""
        passages = build_passage_documents(treebank)
        span_cols = ["doc_key", "start_char", "end_char"]
        methods = {
            "learned": self.segment(passages),
            "rule": segment.tokenize(passages),
        }
        predicted = (
            words.select(*span_cols, lit(name).alias("method"))
            for name, words in methods.items()
        )
        gold = gold_words_with_offsets(treebank).select(
            *span_cols, explode(lit(list(methods))).alias("method")
        )
        scores = compute_match_scores(
            reduce(DataFrame.union, predicted), gold, ["method"]
        )
        return {
            method: row.asDict()
            for method, row in scores.select(
                "method", struct(scores.columns[1:])
            ).collect()
        }

    @cached_property
    def _shared_weights(self) -> Broadcast:
        spark = self.weights.sparkSession
        sparse_weights = self.weights.toArrow()
        weights = np.zeros(1 << _SLOT_BITS, np.float32)
        weights[sparse_weights["slot"].to_numpy()] = sparse_weights["weight"].to_numpy()
        ship_package(spark)
        return spark.sparkContext.broadcast(
            weights + np.float32(self.bias / len(_TEMPLATES))
        )


class _BoundaryCandidates:
    """Candidate word boundaries for a batch of texts, one before each character."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        self.codes, self.text_starts = encode_code_points(texts.to_pylist(), _MARGIN)
        classes = translate_code_points(self.codes, _classify_char)
        letters = translate_code_points(self.codes, lambda char: char.lower()[0])
        self.is_space = classes == ord(" ")
        self.is_inner = ~self.is_space & ~np.roll(self.is_space, 1)
        letters[self.is_space] = ord(" ")

        is_digit = self._is_among("0123456789")
        in_word = np.isin(classes, list(b"Aam0")) | self._is_among(".,") & np.roll(
            is_digit, 1
        ) & np.roll(is_digit, -1)
        self.rule_cuts = ~(in_word & np.roll(in_word, 1))

        trigram_hashes = (
            np.roll(letters, -2)
            + (np.roll(letters, -1) + letters * _HASH_MULTIPLIER) * _HASH_MULTIPLIER
        )
        lang_ids = np.array(
            [
                zlib.crc32((lang or "").encode())
                for lang in [None, *languages.to_pylist()]
            ],
            np.uint32,
        )
        self.views = {
            "kinds": classes,
            "letters": letters,
            "openings": trigram_hashes[_last_flagged_index(~self.is_inner)],
            "languages": np.repeat(
                lang_ids, np.diff([0, *self.text_starts, len(classes)])
            ),
        }

    def features(self) -> Iterator[np.ndarray]:
        """Yield the hash slots of all candidates, one array per feature template."""
        for template_index, template in enumerate(_TEMPLATES):
            hashes = (
                self.rule_cuts + np.uint32(2 * template_index + 1)
            ) * _HASH_MULTIPLIER
            for view, before, after in template:
                for shift in range(before, -after, -1):
                    hashes ^= np.roll(self.views[view], shift)
                    hashes *= _HASH_MULTIPLIER
            yield hashes >> (32 - _SLOT_BITS)

    def words(self, weights: np.ndarray) -> pa.ListArray:
        overrides = sum(weights[slots] for slots in self.features()) > 0
        splits = ~self.is_inner | (self.rule_cuts ^ overrides)
        starts = np.flatnonzero(splits & ~self.is_space)
        ends = np.flatnonzero(splits & ~np.roll(self.is_space, 1))
        bounds = np.searchsorted(starts, [*self.text_starts, len(splits)])
        first_words, text_offsets = (
            np.repeat(values, np.diff(bounds))
            for values in (bounds[:-1], self.text_starts)
        )
        gap_starts = np.maximum(np.insert(ends, 0, 0)[:-1], text_offsets)

        is_sentence_start = self._after_sentence_end(gap_starts, starts, ends)
        is_sentence_start[first_words] = True
        sentence_ids = np.cumsum(is_sentence_start)
        text = self.codes.tobytes().decode("utf-32-le")
        pieces = [
            text[start:end]
            for start, end in zip(gap_starts.tolist(), ends.tolist(), strict=True)
        ]
        words = {
            "piece": pa.array(pieces, pa.string()),
            "start_char": starts - text_offsets,
            "end_char": ends - text_offsets,
            "space_after": self.is_space[ends],
            "sentence_num": sentence_ids - sentence_ids[first_words] + 1,
            "word_num": np.arange(len(starts))
            - _last_flagged_index(is_sentence_start)
            + 1,
        }
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), pa.record_batch(words).to_struct_array()
        )

    def _after_sentence_end(
        self, gap_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        def consists_of(characters: str) -> np.ndarray:
            return sum_ranges(self._is_among(characters), starts, ends) == ends - starts

        follows_space = self.is_space[starts - 1]
        has_end = consists_of(segment.END_MARKS)[
            _last_flagged_index(follows_space | ~consists_of(segment.CLOSERS))
        ]
        return follows_space & np.roll(has_end, 1) | (
            sum_ranges(self._is_among("\n"), gap_starts, starts) > 0
        )

    def _is_among(self, characters: str) -> np.ndarray:
        return reduce(np.logical_or, (self.codes == ord(char) for char in characters))


def _classify_char(char: str) -> str:
    """Map whitespace, uppercase letters, other letters, marks and numbers to a space, ``A``, ``a``, ``m`` and ``0``.

    ASCII punctuation maps to itself, and any other character to its major Unicode category.
    """
    category = unicodedata.category(char)
    if "\t" <= char <= "\r" or category[0] == "Z":
        return " "
    if category[0] in "LMN":
        return "A" if category == "Lu" else {"L": "a", "M": "m", "N": "0"}[category[0]]
    return char if char.isascii() else category[0]


def _last_flagged_index(flags: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(flags, np.arange(len(flags)), 0))


def _generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for passages in (
            batch[part] for part in iter_bounded_slices(pc.binary_length(batch["text"]))
        ):
            candidates, ends = (
                _BoundaryCandidates(passages["text"], passages["lang"]),
                passages["ends"],
            )
            splits = np.zeros(len(candidates.codes), bool)
            splits[
                ends.flatten().to_numpy()
                + np.repeat(candidates.text_starts, ends.value_lengths())
            ] = True
            slots = np.column_stack(
                [slots[candidates.is_inner] for slots in candidates.features()]
            ).astype(np.int32)
            features = pa.FixedSizeListArray.from_arrays(
                slots.ravel(), len(_TEMPLATES)
            ).cast(pa.list_(pa.int32()))
            yield pa.record_batch(
                {
                    "features": features,
                    "overruled": (splits ^ candidates.rule_cuts)[candidates.is_inner],
                }
            )
