import pytest
from pyspark.sql import functions as F

from batchlens.operators import weather as W
from batchlens.operators import weather_quality as Q
from batchlens.plans import weather as P
from tests.conftest import assert_matches_sql

JOBS = [
    "fahrenheit_readings",
    "min_by_station",
    "max_by_station",
    "coldest_reading",
    "hottest_reading",
    "station_extremes",
    "station_year_extremes",
    "weather_archive",
    "repaired_temperatures",
    "unusual_readings",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_duckdb_query(spark, sf001, name):
    expected = assert_matches_sql(getattr(P, name)(spark, sf001), getattr(P, name.upper() + "_SQL"), sf001)
    assert expected


@pytest.fixture()
def small_obs(spark):
    rows = [
        ("X", "2020-01-01", "TMIN", -50),
        ("X", "2020-01-02", "TMIN", 0),
        ("X", "2020-01-02", "TMAX", 100),
        ("Y", "2020-01-01", "XTMIN", -100),
        ("Y", "2020-01-01", "PRCP", 999),
        ("Y", "2020-01-03", "tmin", -400),
        ("Y", "2020-01-04", "TMIN", None),
    ]
    df = spark.createDataFrame(rows, "station_id string, d string, element string, value long")
    return df.select("station_id", F.to_date("d").alias("obs_date"), "element", "value")


def test_substring_match_and_conversion_order(spark, small_obs):
    minima = dict(W.min_by_station(small_obs).collect())
    assert minima == {"X": -50 * 0.1 * 1.8 + 32, "Y": -100 * 0.1 * 1.8 + 32}
    assert dict(W.max_by_station(small_obs).collect()) == {"X": 50.0}
    assert W.coldest_reading(small_obs).first()["temp_f"] == pytest.approx(14.0)
    assert W.hottest_reading(small_obs).first()["temp_f"] == pytest.approx(50.0)
    both = {r.station_id: (r.min_temp_f, r.max_temp_f) for r in W.station_extremes(small_obs).collect()}
    assert both["Y"][1] is None


def test_conversion_keeps_operation_order(spark):
    values = spark.range(-500, 501).select(F.col("id").alias("value"))
    from batchlens.functions.numbers import tenths_c_to_f

    got = [r[0] for r in values.select(tenths_c_to_f("value")).orderBy("value").collect()]
    assert got == [v * 0.1 * 1.8 + 32 for v in range(-500, 501)]


def test_extremes_ignore_repeats_and_ties_go_to_smaller_station(spark):
    rows = [("B", "2020-01-01", "TMIN", -10), ("A", "2020-01-02", "TMIN", -10), ("A", "2020-01-01", "TMIN", -10)]
    df = spark.createDataFrame(rows, "station_id string, d string, element string, value long")
    df = df.select("station_id", F.to_date("d").alias("obs_date"), "element", "value")
    coldest = W.coldest_reading(df.unionByName(df)).first()
    assert (coldest.station_id, str(coldest.obs_date)) == ("A", "2020-01-01")


def test_archive_sets_faulty_readings_aside_and_is_replaced(spark, sf0001, tmp_path):
    out = str(tmp_path / "archive")
    first = P.weather_archive(spark, sf0001, out).count()
    faulty = spark.read.parquet(f"{out}/faulty")
    obs = spark.read.parquet(f"{sf0001}/weather_obs.parquet")
    expected = obs.where("element RLIKE 'TMIN|TMAX|PRCP' AND (value IS NULL OR qflag IS NOT NULL)")
    assert faulty.exceptAll(expected).count() == expected.exceptAll(faulty).count() == 0
    assert P.weather_archive(spark, sf0001, out).count() == first
    assert spark.read.parquet(f"{out}/faulty").count() == expected.count()
    assert sorted(p.name for p in (tmp_path / "archive").iterdir() if not p.name.startswith(".")) == ["archive", "earlier", "faulty"]


def test_repair_carries_readings_over_years(spark):
    # made-up readings for the test
    rows = [("X", "2019-12-30", 10, None, 1), ("X", "2019-12-30", 20, None, 1), ("X", "2021-01-02", None, None, 1), ("X", "2018-01-01", 5, "S", 1), ("X", "2021-01-01", 30, "S", 1)]
    obs = spark.createDataFrame([(s, d, "TMIN", v, q, r) for s, d, v, q, r in rows], "station_id string, day string, element string, value long, qflag string, received_at long")
    found = Q.repaired_temperatures(obs.withColumn("obs_date", F.to_date("day")))
    got = sorted((str(r.obs_date), r.temp_f and round(r.temp_f, 2), r.repaired, str(r.source_date)) for r in found.collect())
    assert got == [
        ("2018-01-01", None, True, "None"), ("2019-12-30", 33.8, False, "2019-12-30"), ("2019-12-30", 35.6, False, "2019-12-30"),
        ("2021-01-01", 35.6, True, "2019-12-30"), ("2021-01-02", 35.6, True, "2019-12-30"),
    ]
