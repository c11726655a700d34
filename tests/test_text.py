import pytest

from batchlens.sources import text as TX
from batchlens.sources.writers import write_lines


def _lines(spark, tmp_path, rows, name, encoding="UTF-8", line_sep="\n"):
    path = str(tmp_path / name)
    write_lines(spark.createDataFrame([(r,) for r in rows], "value string"), path, encoding, line_sep)
    return TX.read_lines(spark, path, encoding)


def test_purchases_keep_text_ids_and_quarantine_bad_amounts(spark, tmp_path):
    lines = _lines(spark, tmp_path, ["07,1,1.5,extra", "7,2", "7,3,abc", "8,4,", "9,5,-2.25"], "p")
    loaded = TX.parse_purchases(lines)
    assert sorted(tuple(r) for r in loaded.good.collect()) == [("07", 1.5), ("9", -2.25)]
    assert sorted(r.line for r in loaded.quarantine.collect()) == ["7,2", "7,3,abc", "8,4,"]


def test_people_file_with_crlf(spark, tmp_path):
    # made-up people for the test
    rows = ["0, Ada ,31,120", "1,ÉMILE,,5", "2,Zoë,40,x", "3,Bo,22,7,extra"]
    loaded = TX.parse_people(_lines(spark, tmp_path, rows, "people", line_sep="\r\n"))
    assert sorted(tuple(r) for r in loaded.good.collect()) == [(0, " Ada ", 31, 120), (3, "Bo", 22, 7)]
    assert sorted(r.line for r in loaded.quarantine.collect()) == ["1,ÉMILE,,5", "2,Zoë,40,x"]


def test_observations_keep_measure_exactly(spark, tmp_path):
    rows = ["S1,20200101,TMIN ,-50,,,,", "S1,20200101,TMAX,,,,,", "S2,20200102,PRCP,7,a,b,c,0700"]
    loaded = TX.parse_observations(_lines(spark, tmp_path, rows, "obs"))
    assert sorted(tuple(r) for r in loaded.good.collect()) == [("S1", "TMIN ", -50.0), ("S2", "PRCP", 7.0)]
    assert loaded.quarantine.count() == 1


@pytest.mark.parametrize(
    "layout,line", [("tab", "7\t42\t4\t1700000000"), ("space", "7  42 4   1700000000"), ("colon", "7::42::4::1700000000")]
)
def test_rating_layouts(spark, tmp_path, layout, line):
    (row,) = TX.parse_ratings(_lines(spark, tmp_path, [line], layout), layout).collect()
    assert (row.user_id, row.item_id, row.rating, str(row.rated_at)) == (7, 42, 4.0, "2023-11-14 22:13:20")


def test_rating_timestamp_is_optional_and_extra_fields_ignored(spark, tmp_path):
    rows = TX.parse_ratings(_lines(spark, tmp_path, ["1::2::3.5", "1::2::3::0::x"], "r"), "colon").collect()
    got = sorted((r.rating, str(r.rated_at)) for r in rows)
    assert got == [(3.0, "1970-01-01 00:00:00"), (3.5, "None")]


def test_malformed_rating_fails_the_job(spark, tmp_path):
    with pytest.raises(Exception, match="malformed rating line"):
        TX.parse_ratings(_lines(spark, tmp_path, ["1\t2\t3", "1\t2"], "bad"), "tab").collect()


def test_latin1_catalogue_round_trip(spark, tmp_path):
    # made-up catalogue lines for the test
    rows = ["42::Café Nord (1990)::Drama", "7::  Ørsted  ::(no genres listed)"]
    names = TX.parse_item_names(_lines(spark, tmp_path, rows, "cat", encoding="ISO-8859-1"), "::")
    assert sorted(tuple(r) for r in names.collect()) == [(7, "  Ørsted  "), (42, "Café Nord (1990)")]
    raw = (tmp_path / "cat").glob("part-*")
    assert b"Caf\xe9" in b"".join(p.read_bytes() for p in raw)


def test_malformed_catalogue_line_fails(spark, tmp_path):
    with pytest.raises(Exception, match="malformed catalogue line"):
        TX.parse_item_names(_lines(spark, tmp_path, ["x|Title"], "cat"), "|").collect()


def test_latin1_name_file_and_adjacency_file(spark, tmp_path):
    # made-up name lines for the test
    _lines(spark, tmp_path, ['1 "ÉCLAIR"', '2 "BJØRN/X" ', '1 "LATER"', "bad"], "names", encoding="ISO-8859-1")
    loaded = TX.read_node_names(spark, str(tmp_path / "names"))
    ordered = [(r.node_id, r.name) for r in loaded.good.orderBy("line_no").collect()]
    assert ordered == [(1, "ÉCLAIR"), (2, "BJØRN/X"), (1, "LATER")]
    assert [r.line for r in loaded.quarantine.collect()] == ["bad"]
    _lines(spark, tmp_path, ["1 2 3 ", "", "4 x"], "links")
    adjacency = TX.read_adjacency(spark, str(tmp_path / "links"))
    assert [(r.node_id, r.neighbors) for r in adjacency.good.collect()] == [(1, [2, 3])]
    assert adjacency.quarantine.count() == 1


def test_line_numbers_follow_file_names_then_lines(spark, tmp_path):
    folder = tmp_path / "many"
    folder.mkdir()
    (folder / "b.txt").write_text("b1\nb2\n")
    (folder / "a.txt").write_text("a1\n" + "a\n" * 5000 + "a-last\n")
    lines = [r.line for r in TX.numbered_lines(spark, str(folder)).orderBy("line_no").collect()]
    assert lines[0] == "a1" and lines[-3:] == ["a-last", "b1", "b2"]


def test_one_call_readers(spark, tmp_path):
    # made-up ratings, catalogue, people, weather and order lines for the test
    _lines(spark, tmp_path, ["5\t6\t2.5\t60"], "r")
    assert [(r.user_id, r.rating) for r in TX.read_ratings(spark, str(tmp_path / "r")).collect()] == [(5, 2.5)]
    _lines(spark, tmp_path, ["3|Été (2001)|x|y"], "c", encoding="ISO-8859-1")
    assert [tuple(r) for r in TX.read_item_names(spark, str(tmp_path / "c")).collect()] == [(3, "Été (2001)")]
    _lines(spark, tmp_path, ["9,Al,30,4\r"], "p")
    assert TX.read_people(spark, str(tmp_path / "p")).good.first().name == "Al"
    _lines(spark, tmp_path, ["S,20200101,TMAX,7"], "o")
    assert TX.read_observations(spark, str(tmp_path / "o")).good.first().tenths_c == 7.0
    _lines(spark, tmp_path, ["01,2,3.5"], "b")
    assert TX.read_purchases(spark, str(tmp_path / "b")).good.first().customer_id == "01"
