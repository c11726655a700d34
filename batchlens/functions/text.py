"""Word tokens as the word count sees them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of characters that are neither a Unicode letter, a Unicode number
# nor '_'.  Combining marks, punctuation, spaces and a stray CR all separate words.
WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"

# Any character in U+0000..U+007F.
ASCII_CHAR = r"[\x00-\x7F]"


def word_tokens(text: Column | str) -> Column:
    """Array of the upper-cased tokens of one line, empty pieces kept.

    Upper-casing uses full Unicode case mapping (``ß`` becomes ``SS``).  Splitting
    keeps the empty piece before a leading separator, after a trailing one and
    for an empty line, so ``"Don't stop."`` gives ``DON, T, STOP, ""``.
    """
    return F.split(F.upper(text), WORD_SEPARATOR, -1)


def has_ascii(word: Column | str) -> Column:
    """True when the string holds at least one ASCII character."""
    return F.col(word).rlike(ASCII_CHAR) if isinstance(word, str) else word.rlike(ASCII_CHAR)
