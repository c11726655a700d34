import glob
import os
import shutil

import pytest

from batchlens.operators import summaries as S
from batchlens.operators import weather as W
from batchlens.operators import words as T
from batchlens.sources.tables import read_table
from batchlens.streaming import running as R
from batchlens.streaming.upsert import UpsertTable
from tests.conftest import normalise


def _split_into_files(spark, folder, name, out, n_files):
    read_table(spark, folder, name).repartition(n_files).write.parquet(out)
    return sorted(glob.glob(os.path.join(out, "part-*.parquet")))


def _land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def _same(a, b):
    assert normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


@pytest.mark.parametrize(
    "table,make,keys,batch",
    [
        ("customer_orders", R.running_customer_totals, ("customer_id",), lambda df: S.customer_totals(df)),
        ("ratings_log", R.running_rating_histogram, ("rating",), lambda df: S.rating_histogram(df)),
        ("book_lines", R.running_word_counts, ("word",), lambda df: T.word_counts(df)),
        ("weather_obs", R.running_station_extremes, ("station_id",), lambda df: W.station_extremes(df)),
    ],
)
def test_stop_and_resume_counts_every_row_once(spark, sf0001, tmp_path, table, make, keys, batch):
    files = _split_into_files(spark, sf0001, table, str(tmp_path / "src"), 4)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    upserts = UpsertTable(out + "/table", keys)
    _land(files[:2], landing)
    R.run_upserts(make(R.file_stream(spark, landing, files_per_batch=1)), upserts, out + "/checkpoint")
    _land(files[2:], landing)
    R.run_upserts(make(R.file_stream(spark, landing, files_per_batch=1)), upserts, out + "/checkpoint")
    R.run_upserts(make(R.file_stream(spark, landing, files_per_batch=1)), upserts, out + "/checkpoint")
    _same(upserts.current(spark), batch(read_table(spark, sf0001, table)))


def test_replayed_batch_counts_once(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "t"), ("k",))
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    table.write_batch(first, 0)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    assert sorted(tuple(r) for r in table.current(spark).collect()) == [("a", 5), ("b", 2)]


def test_compacted_table_keeps_current_rows(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "t"), ("k",))
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), 0)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    fresh = table.compact(spark, str(tmp_path / "t2"))
    fresh.write_batch(spark.createDataFrame([("b", 9)], "k string, n long"), 2)
    assert sorted(tuple(r) for r in fresh.current(spark).collect()) == [("a", 5), ("b", 9)]


def test_late_and_resent_readings_in_arrival_order(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    obs = read_table(spark, sf0001, "weather_obs")
    late = obs.where(F.months_between("received_at", "obs_date") > 2).count()
    assert late > 0
    cuts = obs.select(F.percentile_approx("received_at", [0.25, 0.5, 0.75])).first()[0]
    bounds = [None, *cuts, None]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    upserts = UpsertTable(out + "/table", ("station_id",))
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = obs
        if lo is not None:
            part = part.where(F.col("received_at") >= lo)
        if hi is not None:
            part = part.where(F.col("received_at") < hi)
        part.coalesce(1).write.parquet(f"{tmp_path}/arrivals/{i}")
        _land(sorted(glob.glob(f"{tmp_path}/arrivals/{i}/part-*.parquet")), landing)
        if i == 1:
            # the same batch sent again under another file name
            again = sorted(glob.glob(f"{tmp_path}/arrivals/{i}/part-*.parquet"))[0]
            shutil.copy(again, os.path.join(landing, "resent-" + os.path.basename(again)))
        R.run_upserts(R.running_station_extremes(R.file_stream(spark, landing, files_per_batch=1)), upserts,
                      out + "/checkpoint")
    _same(upserts.current(spark), W.station_extremes(obs))
