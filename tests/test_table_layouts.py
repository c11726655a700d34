"""Jobs on tables stored as folders of part files, and on empty tables."""

import pytest

from batchlens.operators.sketches import tracked_items
from batchlens.plans import graph, splits, streams, weather, words
from batchlens.sources.tables import TABLES, read_table

STREAMS = ["customer_totals_stream", "word_counts_stream", "rating_histogram_stream", "item_popularity_stream", "station_extremes_stream"]


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("layouts")
    for name in TABLES:
        table = read_table(spark, sf0001, name)
        table.repartition(3).write.parquet(f"{root}/parts/{name}.parquet")
        table.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root


@pytest.mark.parametrize("job", STREAMS)
def test_streams_read_folders_of_part_files(spark, sf0001, folders, job):
    run = getattr(streams, job)
    assert sorted(map(str, run(spark, f"{folders}/parts").collect())) == sorted(map(str, run(spark, sf0001).collect()))


@pytest.mark.parametrize("job", STREAMS)
def test_streams_of_empty_tables_have_no_rows(spark, folders, job):
    assert getattr(streams, job)(spark, f"{folders}/empty").count() == 0


@pytest.mark.parametrize("job", [splits.holdout_first_ten, splits.holdout_next_ten, splits.holdout_capped, splits.assign_folds, splits.kfold_split, graph.node_name_lookup, graph.bfs_distances, weather.station_record_days, words.distinctive_words_by_book])
def test_empty_tables_give_no_rows(spark, folders, job):
    assert job(spark, f"{folders}/empty").count() == 0


def test_a_sketch_that_cannot_keep_its_error_bound_is_refused():
    with pytest.raises(ValueError):
        tracked_items(1e-9, 20)
