"""Exact arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for money totals over very many rows and for amounts written with
# many decimals.
MONEY_TYPE = "decimal(38,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(amount: Column | str, decimal_type: str = MONEY_TYPE) -> Column:
    """A double read as the shortest decimal that gives it back (``0.1`` is 0.1).

    Going through the string form avoids the binary expansion of the double, so
    sums of these decimals are exact and do not depend on partitioning.
    """
    return _col(amount).cast("string").cast(decimal_type)


def round_half_even_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded to a whole number, halves to even.

    Works on integers only, so the answer is exact however large the sum; a
    floating or decimal mean could land on a half by rounding.  Null when the
    denominator is 0 or null.
    """
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    rem = F.pmod(num, den)
    floor_q = (num - rem).cast("decimal(38,0)") / den
    floor_q = floor_q.cast("long")
    up = (rem * 2 > den) | ((rem * 2 == den) & (F.pmod(floor_q, F.lit(2)) == 1))
    return F.when(den != 0, floor_q + F.when(up, 1).otherwise(0))


def tenths_c_to_f(tenths: Column | str) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, as ``v * 0.1 * 1.8 + 32``.

    The order of operations is kept on purpose: ``v * 0.18 + 32`` differs in the
    last bit for about half of all readings.
    """
    return _col(tenths).cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def epoch_seconds(ts: Column | str, timezone_free: bool = True) -> Column:
    """Whole seconds since 1970-01-01 00:00:00.

    A timestamp without time zone is read as UTC wall-clock time, so the
    answer does not depend on the session time zone.
    """
    if timezone_free:
        return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts).cast("timestamp_ntz"))
    return F.unix_seconds(_col(ts))
