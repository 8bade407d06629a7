"""Hourly counts and sessions of arriving events, in any order and after restarts.

The small event tables are made up for the tests.
"""

import datetime
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from hourglass.streaming import events
from hourglass.streaming.sinks import folder_stream
from tests.conftest import sf_dir
from tests.oracle import assert_matches

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"
START = datetime.datetime(2021, 1, 1)


def made_events(seed=1, n=600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ts = START + datetime.timedelta(minutes=5 * rng.randrange(5 * 288)) if rng.random() > 0.03 else None
        rows.append((i, ts, rng.choice([1] * 6 + [2, 3, None]), rng.choice(["view", "buy", None])))
    return rows + rows[:20]


def deliver(spark, rows, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, EVENTS).toArrow(), f"{folder}/{name}.parquet")


def in_batches(spark, tmp_path, rows, start, n_batches=4):
    """Deliver the rows in several files, with a stop after each and one start without news."""
    landing, out, ck = (str(tmp_path / p) for p in ("in", "out", "ck"))
    schema = spark.createDataFrame([], EVENTS).schema
    for k in range(n_batches):
        deliver(spark, rows[k::n_batches], landing, f"part{k}")
        start(folder_stream(spark, landing, schema), out, ck).awaitTermination()
    start(folder_stream(spark, landing, schema), out, ck).awaitTermination()
    return out, schema


def test_counts_in_time_and_late_events_add_up_to_the_input(spark, tmp_path):
    rows = sorted(made_events(), key=lambda r: r[1] or START)
    # mostly in order of time, with a few events that come days late
    rows = [r for i, r in enumerate(rows) if i % 40] + rows[::40]
    quarter = -(-len(rows) // 4)
    rows = [r for i in range(quarter) for r in rows[i::quarter]]  # batch k gets the k-th quarter
    out, schema = in_batches(spark, tmp_path, rows, events.start_hourly_events)
    got = {(r.hour, r.event_type): (r.n_events, r.n_late) for r in events.hourly_events_result(spark, out, schema).collect()}

    def hour(r):
        return (r[1] and r[1].replace(minute=0), r[3])

    late = [tuple(r) for r in events.late_events(spark, out, schema).collect()]
    assert {k: n for k, (n, _) in got.items()} == Counter(map(hour, rows))
    assert {k: n for k, (_, n) in got.items() if n} == Counter(map(hour, late))
    assert not Counter(late) - Counter(rows)  # unchanged
    without_time = sum(r[1] is None for r in rows)
    assert without_time < len(late) < len(rows) / 4
    newest = max(r[1] for r in rows if r[1])
    assert all(r[1] is None or newest - r[1] > datetime.timedelta(days=1) for r in late)
    state = events.last_hours(spark, f"{out}/hours").where("open").collect()
    assert all(newest - r.hour <= datetime.timedelta(hours=25) for r in state)  # old hours have left


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_do_not_depend_on_the_order_of_arrival(spark, tmp_path, seed):
    rows = made_events(5, 300)
    random.Random(seed).shuffle(rows)
    out, _ = in_batches(spark, tmp_path, rows, events.start_user_sessions, 3)
    expected = []
    for user in (1, 2, 3):
        session = None
        for ts in sorted(r[1] for r in rows if r[2] == user and r[1]):
            if session and ts - session[2] < datetime.timedelta(minutes=30):
                session[2:] = [ts, session[3] + 1]
            else:
                session = [user, ts, ts, 1]
                expected.append(session)
    got = sorted(map(list, events.user_sessions_result(spark, out).collect()))
    assert got == expected
    newest = max(s[2] for s in expected)
    closed = events.user_sessions_result(spark, out, closed_only=True).count()
    assert closed == sum(newest - s[2] >= datetime.timedelta(minutes=30) for s in expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_jobs_match_sql(spark, scale):
    data = sf_dir(scale)
    assert_matches(events.stream_user_sessions(spark, data), events.USER_SESSIONS_SQL, data)
    assert_matches(events.stream_hourly_events(spark, data).drop("n_late"), events.HOURLY_EVENTS_SQL, data)
