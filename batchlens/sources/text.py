"""Readers for the delimited text files the jobs receive.

Every reader starts from ``spark.read.text``: splits ignore quoting and extra
fields, as the files were written without any.  Readers that quarantine return
the good rows and the rejected lines with their text; strict readers fail the
job on a malformed line instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.graph import parse_adjacency, parse_node_names
from batchlens.operators.ranking import row_number_by

INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Field separators of the rating layouts: one tab, any run of whitespace, or '::'.
RATING_SEPARATORS = {"tab": "\t", "space": r"\s+", "colon": "::"}


@dataclass
class Loaded:
    """Rows that parsed, and the lines set aside with their text."""

    good: DataFrame
    quarantine: DataFrame


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8", line_sep: str | None = None) -> DataFrame:
    """``(value)``: one row per line of the text files at ``path``, line breaks removed.

    ``\\n``, ``\\r\\n`` and ``\\r`` all end a line, or ``line_sep`` alone if given.
    The text source decodes UTF-8 only; for another charset the raw bytes of each
    line are decoded here.
    """
    lines = spark.read.text(path, lineSep=line_sep).select("value")
    if encoding.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        return lines
    return lines.select(F.decode(F.col("value").cast("binary"), encoding).alias("value"))


def _fields(sep: str, regex: bool = False) -> Column:
    pattern = sep if regex else "".join("\\" + c if not c.isalnum() else c for c in sep)
    return F.split(F.col("value"), pattern, -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def _number(text: Column) -> Column:
    return F.when(F.trim(text).rlike(NUMBER), F.trim(text).try_cast("double"))


def parse_purchases(lines: DataFrame) -> Loaded:
    """``(customer_id, amount)`` from ``customer,product,amount`` lines.

    The customer id is kept as text, leading zeros included.  A line with fewer
    than three fields or an empty or non-numeric amount is quarantined.
    """
    f = _fields(",")
    parsed = lines.select("value", _field(f, 0).alias("customer_id"), _number(_field(f, 2)).alias("amount"),
                          F.size(f).alias("_n"))
    ok = (F.col("_n") >= 3) & F.col("amount").isNotNull()
    return Loaded(parsed.where(ok).select("customer_id", "amount"), parsed.where(~ok).select(F.col("value").alias("line")))


def parse_people(lines: DataFrame) -> Loaded:
    """``(person_id, name, age, n_friends)`` from ``id,name,age,friends`` lines.

    A trailing CR is removed and the name kept exactly; fields past the fourth
    are ignored.  A line whose id, age or friend count is missing or not an
    integer is quarantined.
    """
    clean = lines.select(F.regexp_replace("value", "\r$", "").alias("value"))
    f = _fields(",")
    parsed = clean.select(
        "value",
        _integer(_field(f, 0)).alias("person_id"),
        _field(f, 1).alias("name"),
        _integer(_field(f, 2)).alias("age"),
        _integer(_field(f, 3)).alias("n_friends"),
        F.size(f).alias("_n"),
    )
    ok = (F.col("_n") >= 4) & F.col("person_id").isNotNull() & F.col("age").isNotNull() & F.col("n_friends").isNotNull()
    good = parsed.where(ok).select("person_id", "name", "age", "n_friends")
    return Loaded(good, parsed.where(~ok).select(F.col("value").alias("line")))


def parse_observations(lines: DataFrame) -> Loaded:
    """``(station_id, measure, tenths_c)`` from fields 0, 2 and 3 of weather records.

    The measure is kept exactly as written.  A line whose reading is missing or
    not a number is quarantined.
    """
    f = _fields(",")
    parsed = lines.select("value", _field(f, 0).alias("station_id"), _field(f, 2).alias("measure"),
                          _number(_field(f, 3)).alias("tenths_c"), F.size(f).alias("_n"))
    ok = (F.col("_n") >= 4) & F.col("tenths_c").isNotNull()
    good = parsed.where(ok).select("station_id", "measure", "tenths_c")
    return Loaded(good, parsed.where(~ok).select(F.col("value").alias("line")))


def _fail_unless(ok: Column, what: str) -> Column:
    return F.when(~ok, F.raise_error(F.concat(F.lit(f"malformed {what} line: "), F.col("value"))))


def parse_ratings(lines: DataFrame, layout: str = "tab") -> DataFrame:
    """``(user_id, item_id, rating, rated_at)`` from rating lines; fails on a malformed line.

    ``layout`` is ``tab``, ``space`` (any whitespace run) or ``colon`` (``::``).
    The fourth field, Unix seconds, is optional; extra fields are ignored.
    """
    sep = RATING_SEPARATORS[layout]
    f = F.split(F.trim(F.col("value")), sep, -1) if layout == "space" else _fields(sep)
    user, item, rating = _integer(_field(f, 0)), _integer(_field(f, 1)), _number(_field(f, 2))
    secs_text = _field(f, 3)
    secs = _integer(secs_text)
    ok = user.isNotNull() & item.isNotNull() & rating.isNotNull() & (secs_text.isNull() | secs.isNotNull())
    at = F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    checked = lines.select(_fail_unless(ok, "rating").alias("_check"), user.alias("user_id"), item.alias("item_id"),
                           rating.alias("rating"), at.alias("rated_at"))
    return checked.where(F.col("_check").isNull()).drop("_check")


def parse_item_names(lines: DataFrame, sep: str = "|") -> DataFrame:
    """``(item_id, title)`` from fields 0 and 1 of catalogue lines; fails on a malformed line."""
    f = _fields(sep)
    ident = _integer(_field(f, 0))
    ok = ident.isNotNull() & (F.size(f) >= 2)
    checked = lines.select(_fail_unless(ok, "catalogue").alias("_check"), ident.alias("item_id"),
                           _field(f, 1).alias("title"))
    return checked.where(F.col("_check").isNull()).drop("_check")


def numbered_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """``(line_no, line)``: lines numbered in the order of file names, then of lines within a file.

    A file's splits reach tasks in offset order, so the row id grows along the
    file.  Lines are numbered from 1 without gaps, by range partitions and their counts.
    """
    lines = read_lines(spark, path, encoding).select(
        F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")
    )
    return row_number_by(lines, ["_file", "_row"], name="line_no").select("line_no", "line")


def read_adjacency(spark: SparkSession, path: str) -> Loaded:
    """Adjacency lines from text files as ``(line_no, node_id, neighbors)``, with quarantine."""
    parsed = parse_adjacency(numbered_lines(spark, path))
    return Loaded(parsed.good, parsed.quarantine)


def read_node_names(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> Loaded:
    """``ID "NAME"`` lines from text files as ``(line_no, node_id, name)``, decoded from ``encoding``."""
    parsed = parse_node_names(numbered_lines(spark, path, encoding))
    return Loaded(parsed.good, parsed.quarantine)


def read_ratings(spark: SparkSession, path: str, layout: str = "tab") -> DataFrame:
    """Rating files as ``(user_id, item_id, rating, rated_at)``; fails on a malformed line."""
    return parse_ratings(read_lines(spark, path), layout)


def read_people(spark: SparkSession, path: str) -> Loaded:
    """Comma-separated, possibly CRLF-terminated people files, with quarantine."""
    return parse_people(read_lines(spark, path))


def read_observations(spark: SparkSession, path: str) -> Loaded:
    """Comma-separated weather records as ``(station_id, measure, tenths_c)``, with quarantine."""
    return parse_observations(read_lines(spark, path))


def read_purchases(spark: SparkSession, path: str) -> Loaded:
    """Comma-separated order lines as ``(customer_id, amount)``, with quarantine."""
    return parse_purchases(read_lines(spark, path))


def read_item_names(spark: SparkSession, path: str, sep: str = "|", encoding: str = "ISO-8859-1") -> DataFrame:
    """Catalogue files as ``(item_id, title)``, decoded from ``encoding``; fails on a malformed line."""
    return parse_item_names(read_lines(spark, path, encoding), sep)
