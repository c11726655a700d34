"""Jobs over small text files that the tests write; all titles, names and ratings are made up."""

import random

import pytest

from batchlens.operators import graph as G
from batchlens.plans import files


def written(folder):
    return [line for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]


def test_words_are_counted_over_a_folder(spark, tmp_path):
    (tmp_path / "books").mkdir()
    (tmp_path / "books" / "a.txt").write_bytes("Don't stop.\r\n\nstraße\n".encode())
    (tmp_path / "books" / "b.txt").write_bytes(b"stop")
    counts = files.count_words(spark, str(tmp_path / "books"), out=str(tmp_path / "out"))
    assert {r.word: r.n for r in counts.collect()} == {"DON": 1, "T": 1, "STOP": 2, "": 2, "STRASSE": 1}
    assert written(tmp_path / "out") == [": 2" if w == "" else f"{w}: {n}" for n, w in
                                         [(1, "DON"), (1, "STRASSE"), (1, "T"), (2, ""), (2, "STOP")]]


def test_popularity_is_listed_least_rated_first(spark, tmp_path):
    (tmp_path / "ratings").write_text("1\t10\t4\t0\n2\t10\t3.5\t0\n1\t20\t5\t0\n")
    (tmp_path / "items").write_bytes("10|Café (1999)|x\n20|Two (2000)|\n30|Unrated|\n".encode("latin-1"))
    job = files.list_item_popularity(spark, str(tmp_path / "ratings"), str(tmp_path / "items"), out=str(tmp_path / "out"))
    assert [tuple(r)[:4] for r in job.orderBy("position").collect()] == [(1, 20, "Two (2000)", 1), (2, 10, "Café (1999)", 2)]
    assert written(tmp_path / "out") == ["Two (2000): 1 ratings", "Café (1999): 2 ratings"]


@pytest.mark.parametrize("ratings,items", [("1\t10\t4\n", "20|Two\n"), ("1\tten\t4\n", "10|One\n"), ("1\t10\t4\n", "10\n")])
def test_popularity_fails_on_malformed_or_missing_items(spark, tmp_path, ratings, items):
    (tmp_path / "ratings").write_text(ratings)
    (tmp_path / "items").write_text(items)
    with pytest.raises(Exception, match="malformed|no name"):
        files.list_item_popularity(spark, str(tmp_path / "ratings"), str(tmp_path / "items")).collect()


def test_chain_between_two_nodes_is_named(spark, tmp_path):
    (tmp_path / "links").write_text("1 3 2 \n\n2 4\n3 4\n4  5 6 7\nx 1\n7 4 4\n")
    (tmp_path / "names").write_bytes('1 "OLD"\n1 "ÉA/ONE"\n2 "TWO"\nbad\n'.encode("latin-1"))
    paths = str(tmp_path / "links"), str(tmp_path / "names")
    chain = files.separation_chain(spark, *paths, start=1, target=5, out=str(tmp_path / "out"))
    assert [tuple(r) for r in chain.collect()] == [(0, 1, "ÉA/ONE"), (1, 2, "TWO"), (2, 4, None), (3, 5, None)]
    assert written(tmp_path / "out") == ["3 steps: ÉA/ONE > TWO > 4 > 5"]
    assert [r.node_id for r in files.separation_chain(spark, *paths).collect()] == [2, 4]
    assert files.separation_chain(spark, *paths, start=5, target=1).collect() == []


def smallest_path(links, start, target, steps):
    paths = [[start]]
    for _ in range(steps + 1):
        done = [p for p in paths if p[-1] == target]
        if done:
            return min(done)
        paths = [p + [n] for p in paths for n in links.get(p[-1], ()) if n not in p]
    return []


def test_chain_equals_all_paths_compared(spark):
    rng = random.Random(3)
    links = {n: [rng.randrange(12) for _ in range(rng.randrange(1, 3))] for n in range(12)}
    adjacency = spark.createDataFrame(list(links.items()), "node_id long, neighbors array<long>")
    for start, target in [(0, 5), (3, 8), (7, 7), (11, 2)]:
        assert G.shortest_chain(adjacency, start, target, 4) == smallest_path(links, start, target, 4)
