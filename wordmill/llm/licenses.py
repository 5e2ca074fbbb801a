"""Detect license texts, notices and names using templates compiled into word-level automata.

Templates use SPDX license list markup. ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and can be
nested. ``<<var;name="...";match="...">>`` marks a variable region. If ``match`` is a list of literals separated by
``|``, the region matches one of them. Any other pattern is treated as a wildcard that matches a sequence of words.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from wordmill.llm.batches import (
    SPACE,
    Words,
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    prepare_text_workers,
    find_run_starts,
    iter_text_slices,
)
from wordmill.llm.columns import unwrap_rows, wrap_rows
from wordmill.llm.license_templates import STANDARD_TEMPLATES, TEXT, LicenseTemplate
from wordmill.runtime.storage import SharedPath

_TEMPLATE_SUFFIX = ".template.txt"
_SCAN_SCHEMA = (
    "n_words long, n_covered long,"
    " matches array<struct<label: string, kind: string, first_word: long, last_word: long>>"
)
_TAG = re.compile(r'<<(\w+)((?:;\w+=".*?")*)>>', re.DOTALL)
_MATCH = re.compile(r';match="(.*?)"(?:;\w+="|\Z)', re.DOTALL)
_LITERAL_ALTERNATIVES = re.compile(r"[\w |'/-]*")
_MAY_BE_EMPTY = re.compile(r".*(?:\*|(?<![+}])\?|\{0,\d*\})\??", re.DOTALL)

# Lowercases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits else SPACE
    for byte in range(256)
).lower()

# Sentinel token ids for out-of-vocabulary words and the end of each text.
_OTHER, _END = -1, -2
# An NFA thread is packed into one integer: next word position in the high bits, start position in the low 32 bits.
_ONE_WORD = 1 << 32


class State(NamedTuple):
    """An automaton state, entered from any of the earlier ``sources`` by consuming ``word`` (None is a wildcard)."""

    word: bytes | None
    sources: frozenset[int]


@dataclass(frozen=True)
class Automaton:
    """An acyclic position automaton. State 0 is the start state, and ``states`` are numbered from 1."""

    states: tuple[State, ...]
    accepting: frozenset[int]

    @classmethod
    def compile(cls, markup: str, variable_words: int) -> "Automaton":
        """Compile template markup, tracking the set of states in which the prefix parsed so far can end."""
        states, end_states, optional_stack = [], frozenset([0]), []

        def add_states(
            sources: frozenset[int], words: Sequence[bytes | None]
        ) -> frozenset[int]:
            for word in words:
                states.append(State(word, sources))
                sources = frozenset([len(states)])
            return sources

        literal, *segments = _TAG.split(markup)
        end_states = add_states(end_states, _tokenize(literal))
        for tag, attributes, literal in zip(
            segments[::3], segments[1::3], segments[2::3], strict=True
        ):
            pattern = match[1] if (match := _MATCH.search(attributes)) else ".+"
            if tag == "beginOptional":
                optional_stack.append(end_states)
            elif tag == "endOptional" and optional_stack:
                end_states |= optional_stack.pop()
            elif tag == "var" and _LITERAL_ALTERNATIVES.fullmatch(pattern):
                end_states = frozenset().union(
                    *[
                        add_states(end_states, _tokenize(choice))
                        for choice in pattern.split("|")
                    ]
                )
            elif tag == "var":
                (last_state,) = add_states(end_states, [None] * variable_words)
                wildcard_states = frozenset(
                    range(last_state - variable_words + 1, last_state + 1)
                )
                end_states = (
                    wildcard_states | end_states
                    if _MAY_BE_EMPTY.fullmatch(pattern)
                    else wildcard_states
                )
            else:
                raise ValueError(f"Unexpected <<{tag}>> in a template")
            end_states = add_states(end_states, _tokenize(literal))
        if optional_stack:
            raise ValueError("A template lacks an <<endOptional>>")

        reachable_without_literals = {0}
        for state_id, state in enumerate(states, 1):
            if state.word is None and state.sources & reachable_without_literals:
                reachable_without_literals.add(state_id)
        if end_states & reachable_without_literals:
            raise ValueError("A template needs some mandatory wording")
        return cls(tuple(states), end_states)

    def mandatory_wording(self) -> set[tuple[bytes, ...]]:
        """Return the unigrams and bigrams that occur on every path to an accepting state."""
        words = [None, *(state.word for state in self.states)]
        bits = {}
        required_by_state = [0]

        def get_ngram_bit(*ngram: bytes | None) -> int:
            return 0 if None in ngram else bits.setdefault(ngram, 1 << len(bits))

        for word, sources in self.states:
            path_masks = (
                required_by_state[source] | get_ngram_bit(words[source], word)
                for source in sources
            )
            required_by_state.append(reduce(and_, path_masks) | get_ngram_bit(word))
        required_mask = reduce(
            and_, (required_by_state[state] for state in self.accepting)
        )
        return {ngram for ngram, mask in bits.items() if required_mask & mask}

    def search(
        self, tokens: np.ndarray, vocabulary: dict[bytes, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end offsets of matches in ``tokens``, which holds ids from ``vocabulary``.

        An NFA thread starts at every token, and all threads advance together one state at a time. When threads reach
        the same state and position, only the earliest start is kept, so a state never has more threads than tokens.
        """
        threads = {0: np.arange(len(tokens)) * (_ONE_WORD + 1)}
        for state_id, (word, sources) in enumerate(self.states, 1):
            next_threads = []
            for source in sources & threads.keys():
                next_tokens = tokens[threads[source] // _ONE_WORD] if source else tokens
                next_threads.append(
                    threads[source][
                        (
                            next_tokens != _END
                            if word is None
                            else next_tokens == vocabulary[word]
                        )
                    ]
                )
            if any(map(len, next_threads)):
                threads[state_id] = _deduplicate_threads(next_threads) + _ONE_WORD
        ends, starts = np.divmod(
            _deduplicate_threads(
                [threads[state] for state in self.accepting & threads.keys()]
            ),
            _ONE_WORD,
        )
        starts, longest_indices = np.unique(starts[::-1], return_index=True)
        return starts, ends[::-1][longest_indices]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    *,
    variable_words: int = 24,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, the template ``matches``, and ``n_covered``, the number of words covered by any match.

    Each match has its template's ``label`` and ``kind`` and zero-based ``first_word`` and ``last_word`` offsets.
    Matches are sorted by position. Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z
    lowercased, so punctuation, line breaks and comment markers are ignored. Required text must match word for word,
    and a wildcard matches up to ``variable_words`` words. For each template, only the longest match per end offset is
    kept, and then the longest per start offset. The remaining matches may overlap.

    Texts are scanned in full, in linear time and without a shuffle. An automaton runs only on batches that contain
    all its required unigrams and bigrams, so templates that do not occur add almost no cost. Null text is treated as
    empty, with no words or matches. All rows are preserved, including duplicates. Existing columns with the same names
    as the output columns are overwritten. Empty input returns no rows.
    """
    if variable_words < 1:
        raise ValueError("variable_words must be at least 1")
    scanner = Scanner.compile(templates, variable_words)
    prepare_text_workers(docs.sparkSession)

    @arrow_udf(_SCAN_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scanner.scan(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    scanned = wrap_rows(docs, scan=scan(col(text_column).cast("string")))
    return unwrap_rows(
        scanned,
        **{name: col("scan")[name] for name in ("n_words", "n_covered", "matches")},
    )


def read_templates(spark: SparkSession, folder: str) -> list[LicenseTemplate]:
    """Read full-text license templates from a folder of SPDX ``<id>.template.txt`` files, using the ids as labels."""
    names = sorted(
        name
        for name in SharedPath(spark, folder).names()
        if name.endswith(_TEMPLATE_SUFFIX)
    )
    if not names:
        raise FileNotFoundError(f"{folder} holds no *{_TEMPLATE_SUFFIX} files")
    markups = {
        name: SharedPath(spark, f"{folder}/{name}").read_bytes().decode("utf-8-sig")
        for name in names
    }
    return [
        LicenseTemplate(name.removesuffix(_TEMPLATE_SUFFIX).lower(), TEXT, markup)
        for name, markup in markups.items()
    ]


@dataclass(frozen=True)
class Scanner:
    """Compiled template automata with a shared vocabulary, used to scan texts within a Spark task."""

    templates: Sequence[LicenseTemplate]
    automata: Sequence[Automaton]
    vocabulary: dict[bytes, int]
    mandatory: Sequence[set[tuple[int, ...]]]
    """The required unigrams and bigrams of each automaton, as token ids."""

    @classmethod
    def compile(
        cls, templates: Sequence[LicenseTemplate], variable_words: int
    ) -> "Scanner":
        automata = [
            Automaton.compile(template.markup, variable_words) for template in templates
        ]
        known_words = sorted(
            {state.word for automaton in automata for state in automaton.states}
            - {None}
        )
        vocabulary = {word: token_id for token_id, word in enumerate(known_words)}
        required_ngrams = [
            {
                tuple(map(vocabulary.get, ngram))
                for ngram in automaton.mandatory_wording()
            }
            for automaton in automata
        ]
        return cls(tuple(templates), automata, vocabulary, required_ngrams)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = to_byte_buffer(texts)
        words = Words.of(
            from_byte_buffer(
                np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
                offsets,
            )
        )
        known_words = pa.array(
            [word + b" " for word in self.vocabulary], pa.large_binary()
        )
        tokens = np.insert(
            pc.index_in(words.array(), known_words).fill_null(_OTHER).to_numpy(),
            words.bounds[1:],
            _END,
        )
        bounds = words.bounds + np.arange(len(words.bounds))

        matches = [np.zeros((3, 0), np.int64)]
        ngrams = _known_ngrams(tokens, len(known_words))
        for template_index, automaton in enumerate(self.automata):
            if self.mandatory[template_index] <= ngrams:
                starts, ends = automaton.search(tokens, self.vocabulary)
                matches.append(
                    np.stack([starts, ends, np.full(len(starts), template_index)])
                )
        matches = np.concatenate(matches, axis=1)
        starts, ends, template_indices = matches[:, np.lexsort(matches[::-1])]
        text_indices = np.searchsorted(bounds, starts, "right") - 1

        prev_max_ends = np.maximum.accumulate(np.concatenate([[0], ends]))[:-1]
        newly_covered = np.maximum(ends - np.maximum(starts, prev_max_ends), 0)
        match_fields = {
            "label": pa.array(
                [template.label for template in self.templates], pa.string()
            ).take(template_indices),
            "kind": pa.array(
                [template.kind for template in self.templates], pa.string()
            ).take(template_indices),
            "first_word": starts - bounds[text_indices],
            "last_word": ends - 1 - bounds[text_indices],
        }
        match_offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(texts))
        ).astype(np.int32)
        return pa.record_batch(
            {
                "n_words": words.counts,
                "n_covered": np.bincount(
                    text_indices, newly_covered, len(texts)
                ).astype(np.int64),
                "matches": pa.ListArray.from_arrays(
                    match_offsets, pa.record_batch(match_fields).to_struct_array()
                ),
            }
        ).to_struct_array()


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _known_ngrams(tokens: np.ndarray, vocab_size: int) -> set[tuple[int, ...]]:
    """Return the distinct in-vocabulary unigrams and bigrams in ``tokens``."""
    is_known = tokens >= 0
    starts = np.flatnonzero(is_known[:-1] & is_known[1:])
    bigrams = (
        pc.unique(tokens[starts].astype(np.int64) * vocab_size + tokens[starts + 1])
        .to_numpy()
        .tolist()
    )
    unigrams = np.flatnonzero(np.bincount(tokens[is_known])).tolist()
    return {(unigram,) for unigram in unigrams} | {
        divmod(bigram, vocab_size) for bigram in bigrams
    }


def _deduplicate_threads(threads: list[np.ndarray]) -> np.ndarray:
    """Keep the thread with the earliest start at each position, sorted by position."""
    sorted_threads = np.sort(np.concatenate([np.zeros(0, np.int64), *threads]))
    return sorted_threads[find_run_starts(sorted_threads // _ONE_WORD)]
