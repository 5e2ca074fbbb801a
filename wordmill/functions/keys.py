"""Key expressions for documents, words and dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    length,
    sha2,
    substring,
    unhex,
    unix_seconds,
)

_SECONDS_PER_DAY = 24 * 60 * 60


def document_key(identifier: Column, text: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of the identifier and text.

    The key is deterministic across runs and safe to persist. Data is partitioned by this key instead of
    the identifier to avoid skew when one identifier has many texts.
    """
    hash_input = concat_ws(":", length(identifier).cast("string"), identifier, text)
    return unhex(substring(sha2(hash_input, 256), 1, 32))


def word_id(word_num: Column | str = "word_num") -> Column:
    """Build the ``identifier_sentence_word`` ID for the word at ``word_num`` in the current row's sentence."""
    return concat_ws("_", "identifier", "sentence_num", word_num)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
