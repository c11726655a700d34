"""Weather readings checked and repaired: a clean archive, series without holes, and outliers.

A reading is faulty if its value is missing or a quality check has flagged it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.numbers import tenths_c_to_f


def good() -> Column:
    return F.col("value").isNotNull() & F.col("qflag").isNull()


def by_measure(obs: DataFrame, codes: tuple[str, ...] = ("TMIN", "TMAX")) -> DataFrame:
    """Every row of ``obs`` whose element holds one of the codes, with that code as ``measure``."""
    found = F.array_compact(F.array(*(F.when(F.col("element").contains(code), F.lit(code)) for code in codes)))
    some = F.lit(False)
    for code in codes:  # a plain condition, which reaches the Parquet scan
        some = some | F.col("element").contains(code)
    return obs.where(some).withColumn("measure", F.explode(found))


@dataclass
class Archive:
    """One clean row per station and day, and the readings that were set aside."""

    days: DataFrame
    faulty: DataFrame


def archive(obs: DataFrame) -> Archive:
    """``days`` is ``(station_id, obs_date, min_temp_f, max_temp_f, precipitation)``; ``faulty`` has all columns of ``obs``.

    Of several readings of one day and measure, the one received last counts, then the
    largest.  One aggregation finds all three measures, first inside the tasks.
    """
    codes = {code: F.col("element").contains(code) for code in ("TMIN", "TMAX", "PRCP")}
    used = obs.where(codes["TMIN"] | codes["TMAX"] | codes["PRCP"])
    last = F.struct("received_at", "value")
    days = used.where(good()).groupBy("station_id", "obs_date").agg(*(F.max(F.when(is_one, last))["value"].alias(code) for code, is_one in codes.items()))
    temperatures = [tenths_c_to_f("TMIN").alias("min_temp_f"), tenths_c_to_f("TMAX").alias("max_temp_f")]
    return Archive(days.select("station_id", "obs_date", *temperatures, F.col("PRCP").alias("precipitation")), used.where(~good()))


def repaired_temperatures(obs: DataFrame) -> DataFrame:
    """``(station_id, obs_date, measure, temp_f, repaired, source_date)``: faulty readings take the latest good one up to their day.

    Of several good readings on that day, the one received last counts, then the largest.
    A reading is compared with those of its own year only; the last good one of each year
    before is carried over from a small table.  So a station's series is never sorted in
    one task, however long it is.
    """
    year = F.year("obs_date").alias("year")
    rows = by_measure(obs).select("station_id", "measure", year, "obs_date", "value", "received_at", good().alias("good"))
    source = F.when(F.col("good"), F.struct("obs_date", "received_at", "value"))
    years = rows.groupBy("station_id", "measure", "year").agg(F.max(source).alias("last"))
    before = Window.partitionBy("station_id", "measure").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    carried = years.select("station_id", "measure", "year", F.max("last").over(before).alias("carried"))
    so_far = Window.partitionBy("station_id", "measure", "year").orderBy("obs_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("latest", F.max(source).over(so_far)).join(carried, ["station_id", "measure", "year"])
    latest = F.coalesce("latest", "carried")
    value, day = F.when(F.col("good"), F.col("value")).otherwise(latest["value"]), F.when(F.col("good"), F.col("obs_date")).otherwise(latest["obs_date"])
    return found.select("station_id", "obs_date", "measure", tenths_c_to_f(value).alias("temp_f"), (~F.col("good")).alias("repaired"), day.alias("source_date"))


def unusual_readings(obs: DataFrame, fences: float = 3.0) -> DataFrame:
    """``(station_id, obs_date, measure, temp_f, low_f, high_f, qflag)``: readings far outside the station's usual range in that month.

    Usual is from ``fences`` quartile ranges below the first quartile to as many above the
    third, over all years.  Rows that were delivered twice count once.  The exact
    quartiles come from counts per value, which are merged like any other sum, so a
    station with very many readings is reduced inside the tasks.
    """
    rows = by_measure(obs.where("value IS NOT NULL").distinct()).withColumn("month", F.month("obs_date"))
    keys = ["station_id", "measure", "month"]
    quartiles = rows.groupBy(*keys).agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    width = (F.col("q")[1] - F.col("q")[0]) * fences
    limits = quartiles.select(*keys, (F.col("q")[0] - width).alias("low"), (F.col("q")[1] + width).alias("high"))
    outside = rows.join(limits, keys).where((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
    return outside.select("station_id", "obs_date", "measure", tenths_c_to_f("value").alias("temp_f"), tenths_c_to_f("low").alias("low_f"), tenths_c_to_f("high").alias("high_f"), "qflag")
