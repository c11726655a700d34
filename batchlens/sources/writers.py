"""Writers of delimited text lines."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shortest_text(value: Column) -> Column:
    """A double as the shortest decimal that reads back to it; empty when null."""
    return F.coalesce(value.cast("string"), F.lit(""))


def joined(sep: str, *cols: Column) -> Column:
    """Fields joined by ``sep``, a null field written as an empty one."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def write_lines(lines: DataFrame, path: str, encoding: str = "UTF-8", line_sep: str = "\n") -> None:
    """Writes the single string column of ``lines`` as text, one line per row, into the new folder ``path``.

    The text sink writes UTF-8 only; for another charset the lines go through
    the CSV sink as one unquoted field with its ``encoding`` option.
    """
    col = lines.columns[0]
    if encoding.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        lines.write.mode("errorifexists").option("lineSep", line_sep).text(path)
        return
    (
        lines.select(F.col(col).alias("value"))
        .write.mode("errorifexists")
        .option("encoding", encoding)
        .option("lineSep", line_sep)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escapeQuotes", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .csv(path)
    )


def with_report(result: DataFrame, report: Callable[[DataFrame], DataFrame], out: str | None) -> DataFrame:
    """``result`` itself, after its report lines are written into the new folder ``out``, if given."""
    if out:
        write_lines(report(result), out)
    return result


def replace_parts(spark: SparkSession, staged: str, folder: str, column: str) -> None:
    """Moves the folders ``column=name`` of ``staged`` to ``folder/name``.

    What stands there already is moved to a new folder below ``folder/earlier``; nothing is deleted.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [s.getPath() for s in files.listStatus(path(staged)) if s.isDirectory()]
    earlier = path(path(folder, "earlier"), f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")
    for part in parts:
        current = path(folder, part.getName().removeprefix(f"{column}="))
        if files.exists(current):
            files.mkdirs(earlier)
            if not files.rename(current, path(earlier, current.getName())):
                raise OSError(f"cannot move {current}")
        if not files.rename(part, current):
            raise OSError(f"cannot move {part}")


def write_listing(listing: DataFrame, path: str, number: str, line: str = "line") -> None:
    """Writes the ``line`` column as text into the new folder ``path``, in the order of ``number``."""
    write_lines(listing.orderBy(number).select(line), path)
