import random
from datetime import datetime, timedelta

import pytest

from batchlens.operators.sessions import half_days, sessions
from batchlens.streaming.running import file_stream
from batchlens.streaming.sessions import run_sessions
from tests.conftest import normalise

SCHEMA = "user_id long, item_id long, rated_at timestamp_ntz"
NOON = datetime(2020, 3, 1, 12)


def _plain_sessions(rows):
    found = []
    for user in {u for u, _, _ in rows}:
        open_ = []
        for at, item in sorted((at, item) for u, item, at in rows if u == user):
            if open_ and at - open_[-1][0] > timedelta(hours=24):
                found.append((user, open_))
                open_ = []
            open_.append((at, item))
        found.append((user, open_))
    return [(u, s[0][0], s[-1][0], len(s), len({i for _, i in s})) for u, s in found]


def _ratings(seed, n=300):
    pick = random.Random(seed)
    # made-up ratings, often exactly a day or a microsecond more apart
    steps = [0, 1, 3600, 43_200, 86_400, 86_400.000001, 200_000]
    at, rows = NOON, []
    for _ in range(n):
        at += timedelta(seconds=pick.choice(steps))
        rows.append((pick.choice([1, 1, 2]), pick.randint(1, 5), at))
    return rows + rows[:10]


def test_sessions_equal_plain_python(spark):
    rows = _ratings(1)
    found = sessions(half_days(spark.createDataFrame(rows, SCHEMA)))
    assert normalise(map(tuple, found.collect())) == normalise(_plain_sessions(rows))


def test_exactly_a_day_keeps_a_session_together(spark):
    rows = [(1, 1, NOON), (1, 2, NOON + timedelta(days=1)), (1, 1, NOON + timedelta(days=2, microseconds=1))]
    found = sessions(half_days(spark.createDataFrame(rows, SCHEMA))).orderBy("started_at").collect()
    assert [(r.n_ratings, r.n_items) for r in found] == [(2, 2), (1, 1)]
    with pytest.raises(ValueError, match="at least"):
        sessions(half_days(spark.createDataFrame(rows, SCHEMA)), break_hours=1)


def test_late_ratings_join_sessions_across_restarts(spark, tmp_path):
    rows = _ratings(2, 60)
    random.Random(3).shuffle(rows)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for start in range(0, len(rows), 35):
        spark.createDataFrame(rows[start : start + 35], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = run_sessions(file_stream(spark, landing, files_per_batch=1), out)
        assert normalise(map(tuple, found.collect())) == normalise(_plain_sessions(rows[: start + 35]))
