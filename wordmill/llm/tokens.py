"""Batch encoding of texts to token ids using a ``tokenizers`` definition file."""

import json
import re
import string
from codecs import charmap_decode
from collections.abc import Iterable
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wordmill.llm.batches import (
    SPACE,
    from_byte_buffer,
    to_byte_buffer,
    is_ascii_whitespace,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 4 * 1024 * 1024
_WORDS_PER_CHUNK = 16
_LATIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_LETTERS = list(string.ascii_letters.encode())
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def _byte_alphabet() -> str:
    """Return the byte-level BPE alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, count(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(0x100))
    )


_BYTE_ALPHABET = _byte_alphabet()


class Encoder:
    """Tokenizer wrapper that caches token ids per word. Output matches the tokenizer's with no special tokens added.

    Plain byte-level BPE never merges across word boundaries, so a text's ids are the concatenation of its words' ids.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = Tokenizer(self._tokenizer.model)
        self._by_word = _encodes_word_by_word(json.loads(definition))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._ends_word = _build_word_boundary_table(
            token.content.encode() for token in added_tokens
        )
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Nulls are treated as empty texts."""
        if self._by_word:
            data, text_offsets = to_byte_buffer(texts)
            split_points = self._cuts(data, text_offsets)
            ids, offsets = to_byte_buffer(
                self._encode_chunks(from_byte_buffer(data, split_points))
            )
            offsets = offsets[np.searchsorted(split_points, text_offsets)]
        else:
            ids, offsets = to_byte_buffer(self._encode_texts(texts.tolist()))
        return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets that no token spans: text boundaries, word ends, and both sides of a newline before a word."""
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._ends_word[data[:-1].astype(np.uint16) << 8 | data[1:]]
        non_ascii = np.flatnonzero(is_split[1:] & (data >= 0x80))
        is_split[non_ascii + 1] = ~np.isin(
            data[non_ascii - 1].astype(int) << 8 | data[non_ascii],
            _UNICODE_SPACE_SUFFIXES,
        )
        newlines = np.flatnonzero(data[:-1] == ord("\n"))
        newlines = newlines[
            np.isin(data[newlines + 1], _LETTERS) & ~np.isin(newlines + 1, text_offsets)
        ]
        is_split[newlines] = is_split[newlines + 1] = is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        uncached = dict_encoded.dictionary[len(self._known) :]
        indices = dict_encoded.indices[len(self._known) :]
        is_word = pc.match_substring_regex(
            uncached.cast(pa.large_string(), safe=False), _LATIN_WORD
        )
        other_chunks = (
            chunk.decode(errors="replace")
            for chunk in uncached.filter(pc.invert(is_word)).tolist()
        )
        new_ids = pc.replace_with_mask(
            uncached, is_word, self._encode_words(uncached.filter(is_word))
        )
        new_ids = pc.replace_with_mask(
            new_ids, pc.invert(is_word), self._encode_texts(other_chunks)
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        # Frequent words appear early, so a full cache stops growing rather than evicting entries.
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known, self._known_ids = dict_encoded.dictionary, ids
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words, which need no pre-tokenization, directly with the model using a non-merging separator."""
        data, offsets = to_byte_buffer(words)
        mapped_text = charmap_decode(
            np.insert(data, offsets[1:], _SEPARATOR).tobytes(), "strict", _BYTE_ALPHABET
        )[0]
        chunk_offsets = [
            *(offsets + np.arange(len(offsets)))[::_WORDS_PER_CHUNK].tolist(),
            len(mapped_text),
        ]
        chunks = [mapped_text[start:end] for start, end in pairwise(chunk_offsets)]
        ids = np.array(
            self._model.encode_batch_fast([chunks], is_pretokenized=True)[0].ids,
            ID_TYPE,
        )
        separator_indices = np.flatnonzero(
            ids == self._model.token_to_id(_BYTE_ALPHABET[_SEPARATOR])
        )
        offsets = np.concatenate(
            [[0], separator_indices - np.arange(len(separator_indices))]
        )
        return from_byte_buffer(
            np.delete(ids, separator_indices).view(np.uint8), offsets * ID_TYPE.itemsize
        )

    def _encode_texts(self, texts: Iterable[str | None]) -> pa.Array:
        encoded = (
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        )
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in encoded], pa.large_binary()
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that all of its tasks share the word cache."""
    return Encoder(definition)


def _build_word_boundary_table(added_tokens: Iterable[bytes]) -> np.ndarray:
    """Build a byte-pair lookup table of word boundaries, which occur before whitespace or after an ASCII letter."""
    is_boundary = np.zeros((0x100, 0x100), bool)
    all_bytes = np.arange(0x100)
    is_boundary[np.ix_(all_bytes > SPACE, is_ascii_whitespace(all_bytes))] = True
    is_boundary[
        np.ix_(_LETTERS, list((string.punctuation + string.digits).encode()))
    ] = True
    for token in added_tokens:
        is_boundary[list(token[:-1]), list(token[1:])] = False
    return is_boundary.ravel()


def _encodes_word_by_word(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    sep = _BYTE_ALPHABET[_SEPARATOR]
    crosses_word_boundary = (
        token.get("rstrip")
        or token.get("single_word")
        or not re.fullmatch(r"<\S*>", token["content"])
        for token in definition.get("added_tokens") or []
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and [token for token in model["vocab"] if sep in token] == [sep]
        and not any(crosses_word_boundary)
    )
