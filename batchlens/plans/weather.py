"""Temperature jobs over the ``weather_obs`` table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import reports as R
from batchlens.operators import weather as W
from batchlens.operators import weather_quality as Q
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table
from batchlens.sources.writers import replace_parts, with_report


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_obs")


def fahrenheit_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every TMIN and TMAX reading in Fahrenheit."""
    return W.fahrenheit_readings(_obs(spark, folder))


def min_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest TMIN reading per station, in Fahrenheit."""
    return W.min_by_station(_obs(spark, folder))


def max_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Highest TMAX reading per station, in Fahrenheit."""
    return W.max_by_station(_obs(spark, folder))


def coldest_reading(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The coldest TMIN reading of the whole table.  A text line goes to ``out``, if given."""
    return with_report(W.coldest_reading(_obs(spark, folder)), R.reading_report, out)


def hottest_reading(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The hottest TMAX reading of the whole table.  A text line goes to ``out``, if given."""
    return with_report(W.hottest_reading(_obs(spark, folder)), R.reading_report, out)


def station_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest TMIN and highest TMAX per station in one pass."""
    return W.station_extremes(_obs(spark, folder))


def station_year_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest TMIN and highest TMAX per station and calendar year."""
    return W.station_year_extremes(_obs(spark, folder))


_TEMP_F = "CAST(value AS DOUBLE) * CAST(0.1 AS DOUBLE) * CAST(1.8 AS DOUBLE) + CAST(32 AS DOUBLE)"
_IS_TMIN = "contains(element, 'TMIN') AND value IS NOT NULL"
_IS_TMAX = "contains(element, 'TMAX') AND value IS NOT NULL"

FAHRENHEIT_READINGS_SQL = f"""
SELECT station_id, obs_date, element, {_TEMP_F} AS temp_f FROM weather_obs
WHERE (contains(element, 'TMIN') OR contains(element, 'TMAX')) AND value IS NOT NULL
"""
MIN_BY_STATION_SQL = f"""
SELECT station_id, min({_TEMP_F}) AS min_temp_f FROM weather_obs WHERE {_IS_TMIN} GROUP BY station_id
"""
MAX_BY_STATION_SQL = f"""
SELECT station_id, max({_TEMP_F}) AS max_temp_f FROM weather_obs WHERE {_IS_TMAX} GROUP BY station_id
"""
COLDEST_READING_SQL = f"""
SELECT station_id, obs_date, {_TEMP_F} AS temp_f FROM weather_obs WHERE {_IS_TMIN}
ORDER BY temp_f, station_id, obs_date LIMIT 1
"""
HOTTEST_READING_SQL = f"""
SELECT station_id, obs_date, {_TEMP_F} AS temp_f FROM weather_obs WHERE {_IS_TMAX}
ORDER BY temp_f DESC, station_id, obs_date LIMIT 1
"""
STATION_EXTREMES_SQL = f"""
SELECT station_id,
       min(CASE WHEN {_IS_TMIN} THEN {_TEMP_F} END) AS min_temp_f,
       max(CASE WHEN {_IS_TMAX} THEN {_TEMP_F} END) AS max_temp_f
FROM weather_obs WHERE ({_IS_TMIN}) OR ({_IS_TMAX}) GROUP BY station_id
"""
STATION_YEAR_EXTREMES_SQL = f"""
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
       min(CASE WHEN {_IS_TMIN} THEN {_TEMP_F} END) AS min_temp_f,
       max(CASE WHEN {_IS_TMAX} THEN {_TEMP_F} END) AS max_temp_f
FROM weather_obs WHERE ({_IS_TMIN}) OR ({_IS_TMAX}) GROUP BY station_id, year(obs_date)
"""


def station_record_days(spark: SparkSession, folder: str) -> DataFrame:
    """The days on which a station set a new record high or low, and the record each one broke."""
    return W.station_record_days(_obs(spark, folder))


def station_extremes_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Text lines with each station's lowest TMIN and highest TMAX; written to ``out``, if given, by measure."""
    lines = R.station_extremes_report(W.station_extremes(_obs(spark, folder)))
    if out:
        lines.select("measure", "line").write.mode("errorifexists").partitionBy("measure").text(out)
    return lines


def weather_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One clean row per station and day, written to ``out/archive``; faulty readings go to ``out/faulty``.

    A rerun replaces both tables, once the new ones are complete; those before are kept under ``out/earlier``.
    """
    out = out or scratch_path(spark, "weather-archive")
    found = Q.archive(_obs(spark, folder))
    staged = f"{out.rstrip('/')}/.new-{uuid.uuid4().hex}"
    found.days.write.parquet(f"{staged}/table=archive")
    found.faulty.write.parquet(f"{staged}/table=faulty")
    replace_parts(spark, staged, out, "table")
    return spark.read.schema(found.days.schema).parquet(f"{out.rstrip('/')}/archive")


def repaired_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Every temperature reading, the faulty ones replaced by the station's latest good one up to that day."""
    return Q.repaired_temperatures(_obs(spark, folder))


def unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures far outside what the station usually has in that month."""
    return Q.unusual_readings(_obs(spark, folder))


_MEASURED = """
measured AS (
  SELECT *, m.measure FROM weather_obs JOIN (VALUES ('TMIN'), ('TMAX'), ('PRCP')) m(measure) ON contains(element, m.measure))
"""
_F = "* CAST(0.1 AS DOUBLE) * CAST(1.8 AS DOUBLE) + CAST(32 AS DOUBLE)"
WEATHER_ARCHIVE_SQL = f"""
WITH {_MEASURED},
last AS (
  SELECT station_id, obs_date, measure, value FROM measured WHERE value IS NOT NULL AND qflag IS NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, measure ORDER BY received_at DESC, value DESC) = 1)
SELECT station_id, obs_date, max(CASE measure WHEN 'TMIN' THEN value END) {_F} AS min_temp_f,
       max(CASE measure WHEN 'TMAX' THEN value END) {_F} AS max_temp_f,
       max(CASE measure WHEN 'PRCP' THEN value END) AS precipitation
FROM last GROUP BY station_id, obs_date
"""
REPAIRED_TEMPERATURES_SQL = f"""
WITH {_MEASURED},
good AS (
  SELECT station_id, measure, obs_date, value FROM measured WHERE value IS NOT NULL AND qflag IS NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, measure ORDER BY received_at DESC, value DESC) = 1)
SELECT station_id, obs_date, measure, value {_F} AS temp_f, false AS repaired, obs_date AS source_date
FROM measured WHERE measure <> 'PRCP' AND value IS NOT NULL AND qflag IS NULL
UNION ALL
SELECT m.station_id, m.obs_date, m.measure, g.value {_F}, true, g.obs_date
FROM (SELECT * FROM measured WHERE measure <> 'PRCP' AND (value IS NULL OR qflag IS NOT NULL)) m
ASOF LEFT JOIN good g ON m.station_id = g.station_id AND m.measure = g.measure AND m.obs_date >= g.obs_date
"""
UNUSUAL_READINGS_SQL = f"""
WITH readings AS (
  SELECT o.*, m.measure, month(obs_date) AS month
  FROM (SELECT DISTINCT * FROM weather_obs WHERE value IS NOT NULL) o
  JOIN (VALUES ('TMIN'), ('TMAX')) m(measure) ON contains(element, m.measure)),
usual AS (
  SELECT station_id, measure, month, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM readings GROUP BY station_id, measure, month)
SELECT station_id, obs_date, measure, value {_F} AS temp_f, (q1 - 3 * (q3 - q1)) {_F} AS low_f,
       (q3 + 3 * (q3 - q1)) {_F} AS high_f, qflag
FROM readings JOIN usual USING (station_id, measure, month)
WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)
"""
STATION_RECORD_DAYS_SQL = """
WITH days AS (
  SELECT station_id, 'TMAX' AS measure, obs_date, max(value) AS v FROM weather_obs
  WHERE contains(element, 'TMAX') AND value IS NOT NULL AND qflag IS NULL GROUP BY station_id, obs_date
  UNION ALL
  SELECT station_id, 'TMIN', obs_date, min(value) FROM weather_obs
  WHERE contains(element, 'TMIN') AND value IS NOT NULL AND qflag IS NULL GROUP BY station_id, obs_date),
before AS (
  SELECT *, CASE measure WHEN 'TMAX' THEN max(v) OVER earlier ELSE min(v) OVER earlier END AS p FROM days
  WINDOW earlier AS (PARTITION BY station_id, measure ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT station_id, measure, obs_date, v * 0.1::DOUBLE * 1.8::DOUBLE + 32 AS temp_f,
       p * 0.1::DOUBLE * 1.8::DOUBLE + 32 AS previous_temp_f
FROM before WHERE p IS NULL OR CASE measure WHEN 'TMAX' THEN v > p ELSE v < p END
"""
STATION_EXTREMES_REPORT_SQL = f"""
WITH lines AS (
  SELECT 'TMIN' AS measure, station_id, printf('%.2f', min_temp_f) AS temp_text FROM ({STATION_EXTREMES_SQL})
  WHERE min_temp_f IS NOT NULL
  UNION ALL
  SELECT 'TMAX', station_id, printf('%.2f', max_temp_f) FROM ({STATION_EXTREMES_SQL}) WHERE max_temp_f IS NOT NULL)
SELECT *, station_id || ': ' || temp_text || 'F' AS line FROM lines
"""
