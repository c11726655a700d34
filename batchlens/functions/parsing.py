"""Line parsing expressions for the raw text tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(line: Column | str) -> Column:
    """Non-empty runs of non-whitespace; leading and trailing blanks give nothing."""
    return F.regexp_extract_all(_col(line), F.lit(r"\S+"), 0)


def integer_tokens(tokens: Column) -> Column:
    """Each token as a bigint, null where it is not a whole number in range."""
    return F.transform(tokens, lambda t: F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint")))


def all_present(values: Column) -> Column:
    """True when no element of the array is null."""
    return ~F.exists(values, lambda v: v.isNull())


def quoted_name(line: Column | str) -> tuple[Column, Column]:
    """``(id, name)`` of an ``ID "NAME"`` line.

    The id is the integer before the first double quote, blanks around it
    ignored; the name is the text between the first and second double quote,
    kept exactly.  Either is null when the line does not have that shape.
    """
    parts = F.split(_col(line), '"', -1)
    id_text = F.trim(F.get(parts, 0))
    ident = F.when(id_text.rlike(r"^[+-]?[0-9]+$"), id_text.try_cast("bigint"))
    name = F.when(F.size(parts) >= 3, F.get(parts, 1))
    return ident, name
