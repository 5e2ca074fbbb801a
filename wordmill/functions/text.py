"""Expressions for tokenization, whitespace handling and slicing text by code point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    lit,
    ltrim,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Whitespace: U+0009 to U+000D and Unicode category Z.
SPACE = r"[\t-\r\p{Z}]"

# A word is a run of letters, marks and numbers, allowing '.' or ',' between digits, or one other non-space character.
# All quantifiers are possessive, so matching takes linear time and constant stack space on words of any length.
_ALPHANUMERIC_RUN = r"[\p{L}\p{M}\p{N}]++"
WORD_PATTERN = rf"(?:{_ALPHANUMERIC_RUN}(?:(?<=[0-9])[.,](?=[0-9]){_ALPHANUMERIC_RUN})*+|[^\t-\r\p{{Z}}])"

_PAGE_CHARS = 512


def split_words(text: Column) -> Column:
    """Tokenize text into an ordered array of words and punctuation marks."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_pieces(text: Column) -> Column:
    """Tokenize text, keeping leading whitespace. Concatenating the pieces restores the text through its last word."""
    return regexp_extract_all(text, lit(rf"\G{SPACE}*+{WORD_PATTERN}"), 0)


def strip_leading_space(text: Column) -> Column:
    """Remove leading whitespace.

    Tries ``ltrim`` first, which is much cheaper than the regex and almost always sufficient.
    """
    trimmed = ltrim(text)
    return when(trimmed.between("!", "\x9f"), trimmed).otherwise(
        regexp_replace(trimmed, rf"\A{SPACE}++", "")
    )


def is_blank(text: Column) -> Column:
    return text.rlike(rf"\A{SPACE}*+\z")


def starts_with_category(word: Column, category: str) -> Column:
    """Return whether the first code point is in the given Unicode general category, such as ``L`` or ``Lu``."""
    return word.rlike(rf"\A\p{{{category}}}")


def paginate(text: Column) -> Column:
    """Split text into fixed-size pages for :func:`slice_pages`."""
    pages = regexp_extract_all(text, lit(rf"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return when(octet_length(text) <= _PAGE_CHARS, array(text)).otherwise(pages)


def slice_pages(pages: Column, start: Column, end: Column) -> Column:
    """Return the zero-based code point range ``[start, end)`` of a paginated text, clamped to its length.

    ``substring`` scans from the start of the text on each call; pagination limits that scan to one page.
    """
    page_offset = pmod(start, _PAGE_CHARS)
    first_page = (start / _PAGE_CHARS).cast("int")
    n_pages = (end / _PAGE_CHARS).cast("int") - first_page + 1
    return concat_ws("", F.slice(pages, first_page + 1, n_pages)).substr(
        page_offset + 1, end - start
    )
