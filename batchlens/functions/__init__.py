"""Column expressions shared by the operators; all run inside the JVM."""

from batchlens.functions.numbers import epoch_seconds, exact_decimal, round_half_even_ratio, tenths_c_to_f
from batchlens.functions.parsing import integer_tokens, quoted_name, whitespace_tokens
from batchlens.functions.text import WORD_SEPARATOR, has_ascii, word_tokens

__all__ = [
    "WORD_SEPARATOR",
    "epoch_seconds",
    "exact_decimal",
    "has_ascii",
    "integer_tokens",
    "quoted_name",
    "round_half_even_ratio",
    "tenths_c_to_f",
    "whitespace_tokens",
    "word_tokens",
]
