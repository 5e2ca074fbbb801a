"""Pure Python reference tokenizer and sentence splitter. For clarity, they scan characters instead of using regexes."""

import unicodedata
from typing import NamedTuple


class Token(NamedTuple):
    word: str
    start: int
    end: int


def is_space(char: str) -> bool:
    return "\t" <= char <= "\r" or unicodedata.category(char)[0] == "Z"


def tokens(text: str) -> list[Token]:
    def is_word_char(index: int) -> bool:
        between_digits = 0 < index < len(text) - 1 and {
            text[index - 1],
            text[index + 1],
        } <= set("0123456789")
        return unicodedata.category(text[index])[0] in "LMN" or (
            text[index] in ".," and between_digits
        )

    result, start = [], 0
    while start < len(text):
        end = start + 1
        while is_word_char(start) and end < len(text) and is_word_char(end):
            end += 1
        if not is_space(text[start]):
            result.append(Token(text[start:end], start, end))
        start = end
    return result


def sentences(text: str, abbreviations: set[str]) -> list[list[Token]]:
    result = []
    previous = None
    after_terminator = False
    for token in tokens(text):
        gap = text[previous.end : token.start] if previous else "\n"
        if "\n" in gap or (gap and after_terminator):
            result.append([])
        result[-1].append(token)
        if gap or token.word not in '"”»)':
            is_abbreviation = (
                token.word == "." and not gap and previous.word.lower() in abbreviations
            )
            after_terminator = token.word in (".", "!", "?") and not is_abbreviation
        previous = token
    return result
