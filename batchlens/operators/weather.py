"""Temperature readings and their extremes per station.

A reading is TMIN (TMAX) when its measure contains that code as a
case-sensitive substring and its value is present; flags are ignored.  All
extremes are aggregates with partial combining, so a station that holds a large
share of the rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.numbers import tenths_c_to_f


def is_reading(code: str, measure: str = "element", value: str = "value") -> Column:
    return F.col(measure).contains(code) & F.col(value).isNotNull()


def fahrenheit_readings(obs: DataFrame, measure: str = "element", value: str = "value") -> DataFrame:
    """``(station_id, obs_date, element, temp_f)`` for every TMIN or TMAX reading."""
    kept = obs.where((F.col(measure).contains("TMIN") | F.col(measure).contains("TMAX")) & F.col(value).isNotNull())
    return kept.select("station_id", "obs_date", measure, tenths_c_to_f(value).alias("temp_f"))


def min_by_station(obs: DataFrame, code: str = "TMIN") -> DataFrame:
    """``(station_id, min_temp_f)``: lowest reading of ``code`` per station."""
    kept = obs.where(is_reading(code)).select("station_id", tenths_c_to_f("value").alias("temp_f"))
    return kept.groupBy("station_id").agg(F.min("temp_f").alias("min_temp_f"))


def max_by_station(obs: DataFrame, code: str = "TMAX") -> DataFrame:
    """``(station_id, max_temp_f)``: highest reading of ``code`` per station."""
    kept = obs.where(is_reading(code)).select("station_id", tenths_c_to_f("value").alias("temp_f"))
    return kept.groupBy("station_id").agg(F.max("temp_f").alias("max_temp_f"))


def coldest_reading(obs: DataFrame, code: str = "TMIN") -> DataFrame:
    """The single lowest reading; ties to the smaller station, then the earlier day."""
    kept = obs.where(is_reading(code)).select("station_id", "obs_date", tenths_c_to_f("value").alias("temp_f"))
    return kept.orderBy("temp_f", "station_id", "obs_date").limit(1)


def hottest_reading(obs: DataFrame, code: str = "TMAX") -> DataFrame:
    """The single highest reading; ties to the smaller station, then the earlier day."""
    kept = obs.where(is_reading(code)).select("station_id", "obs_date", tenths_c_to_f("value").alias("temp_f"))
    return kept.orderBy(F.desc("temp_f"), "station_id", "obs_date").limit(1)


def _extremes(obs: DataFrame, keys: list[Column | str]) -> DataFrame:
    low, high = is_reading("TMIN"), is_reading("TMAX")
    temp = tenths_c_to_f("value")
    kept = obs.where(low | high)
    return kept.groupBy(*keys).agg(
        F.min(F.when(low, temp)).alias("min_temp_f"),
        F.max(F.when(high, temp)).alias("max_temp_f"),
    )


def station_extremes(obs: DataFrame) -> DataFrame:
    """``(station_id, min_temp_f, max_temp_f)`` in one pass; null where a station lacks that kind."""
    return _extremes(obs, ["station_id"])


def station_year_extremes(obs: DataFrame) -> DataFrame:
    """``(station_id, year, min_temp_f, max_temp_f)`` per calendar year of the reading."""
    return _extremes(obs, ["station_id", F.year("obs_date").alias("year")])



def station_record_days(obs: DataFrame) -> DataFrame:
    """``(station_id, measure, obs_date, temp_f, previous_temp_f)``: days warmer or colder than all earlier ones.

    Readings that failed a quality check (``qflag``) don't count, since one of
    them could block all later records.  A station's first day is a record that
    broke none.  Days are summed up first, so a window holds one row per day.
    """
    high, low = (F.when(is_reading(code), F.col("value")) for code in ("TMAX", "TMIN"))
    days = obs.where(F.col("qflag").isNull()).groupBy("station_id", "obs_date").agg(F.max(high).alias("high"), F.min(low).alias("low"))
    # lows with their sign changed, so both kinds of record are the largest value so far
    reached = days.selectExpr("station_id", "obs_date", "stack(2, 'TMAX', high, 'TMIN', -low) AS (measure, reach)")
    earlier = Window.partitionBy("station_id", "measure").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    best = reached.where("reach IS NOT NULL").withColumn("previous", F.max("reach").over(earlier))
    sign = F.when(F.col("measure") == "TMIN", -1).otherwise(1)
    return best.where("previous IS NULL OR reach > previous").select(
        "station_id", "measure", "obs_date",
        tenths_c_to_f(F.col("reach") * sign).alias("temp_f"),
        tenths_c_to_f(F.col("previous") * sign).alias("previous_temp_f"),
    )
