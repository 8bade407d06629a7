"""Incremental jobs over arriving user events: hourly counts and sessions.

``start_*`` starts a query against an output folder and a checkpoint of the caller (reuse
both to go on after a stop), the result functions read what it has written, and the
``(spark, data_dir)`` functions catch up with a data folder and return the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from hourglass.session import run_dir
from hourglass.streaming.sinks import (
    complete_batches,
    latest_per_key,
    read_batches,
    table_stream,
    write_batch,
)

# ---------------------------------------------------------------- hourly counts

# An event is too late when one newer by more than this came in an earlier batch.
ALLOWED_DELAY = "INTERVAL 1 DAY"
HOURS = "hour timestamp_ntz, event_type string, n long, open boolean, newest timestamp_ntz"


def start_hourly_events(events: DataFrame, output: str, checkpoint: str, trigger=None):
    """Count events by hour and type, and set late ones aside.

    The state is a small table of the hours that can still change.  Every batch reads that
    of the batch before, adds its own events and writes the table anew; an hour that no
    event in time can reach any more is written a last time, as closed, and leaves the
    state.  Late events, and those without a time, go unchanged to ``<output>/late``.  A
    batch repeated after a failure finds the same state and decides the same.
    """
    spark = events.sparkSession
    hours, late = f"{output}/hours", f"{output}/late"

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        before = last_hours(spark, hours, batch_id).where("open")
        newest = before.agg(F.max("newest")).first()[0]
        since = F.lit(newest).cast("timestamp_ntz")
        too_late = F.col("ts").isNull() | F.coalesce(F.col("ts") < since - F.expr(ALLOWED_DELAY), F.lit(False))
        write_batch(batch.where(too_late), late, batch_id)
        in_time = batch.where(~too_late)
        counted = in_time.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"), "event_type").agg(
            F.count("*").alias("n")
        )
        times = [t for t in (newest, in_time.agg(F.max("ts")).first()[0]) if t]
        latest = F.lit(max(times, default=None)).cast("timestamp_ntz")
        still_open = F.col("hour") + F.expr("INTERVAL 1 HOUR") > latest - F.expr(ALLOWED_DELAY)
        state = (
            before.select("hour", "event_type", "n")
            .unionByName(counted)
            .groupBy("hour", "event_type")
            .agg(F.sum("n").alias("n"))
            .select("*", still_open.alias("open"), latest.alias("newest"))
        )
        write_batch(state, hours, batch_id)

    writer = events.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def last_hours(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The hours written by the last complete batch, or the last one before ``before``."""
    batches = complete_batches(spark, folder)
    chosen = batches if before is None else [b for b in batches if int(b.split("/batch_id=")[1].split("/")[0]) < before]
    if not chosen:
        return spark.createDataFrame([], HOURS)
    return spark.read.schema(HOURS).parquet(chosen[-1])


def late_events(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The events set aside, as they arrived."""
    return read_batches(spark, f"{output}/late", schema).drop("batch_id")


def hourly_events_result(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """``hour, event_type, n_events, n_late``; ``schema`` is that of the events."""
    written = read_batches(spark, f"{output}/hours", spark.createDataFrame([], HOURS).schema)
    in_time = written.where("NOT open").select("hour", "event_type", "n").union(
        last_hours(spark, f"{output}/hours").where("open").select("hour", "event_type", "n")
    )
    late = late_events(spark, output, schema).select(
        F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"), "event_type", F.lit(1).alias("n"), F.lit(1).alias("late")
    )
    return (
        in_time.withColumn("late", F.lit(0))
        .unionByName(late)
        .groupBy("hour", "event_type")
        .agg(F.sum("n").alias("n_events"), F.sum("late").alias("n_late"))
    )


def stream_hourly_events(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Events per hour and type as they arrive, and how many of them came too late."""
    base = run_dir(spark, "stream_hourly_events")
    output = output or f"{base}/output"
    events = table_stream(spark, data_dir, "events")
    start_hourly_events(events, output, checkpoint or f"{base}/checkpoint").awaitTermination()
    return hourly_events_result(spark, output, events.schema)


# ---------------------------------------------------------------- sessions

QUIET = np.timedelta64(30, "m")
SESSIONS = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, n_events long"


def joined_sessions(start: np.ndarray, end: np.ndarray, n: np.ndarray, quiet=QUIET):
    """Sessions (start, end, events) of one user, joined where less than ``quiet`` lies between."""
    order = np.argsort(start, kind="stable")
    start, end, n = start[order], end[order], n[order]
    reached = np.maximum.accumulate(end)
    first = np.flatnonzero(np.concatenate(([True], start[1:] - reached[:-1] >= quiet)))
    return start[first], np.maximum.reduceat(end, first), np.add.reduceat(n, first)


def _partial_sessions(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sessions within a few events, so that a busy user's events are not shuffled one by one."""
    for frame in frames:
        frame = frame.sort_values(["user_id", "ts"])
        user, ts = frame["user_id"].to_numpy(), frame["ts"].to_numpy("datetime64[us]")
        if len(ts):
            first = np.flatnonzero(np.concatenate(([True], (user[1:] != user[:-1]) | (ts[1:] - ts[:-1] >= QUIET))))
            last = np.append(first[1:], len(ts)) - 1
            yield pd.DataFrame(
                {"user_id": user[first], "session_start": ts[first], "session_end": ts[last], "n_events": last - first + 1}
            )


def _update_user(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Join a user's new events with all sessions so far; return the sessions that changed.

    A session that another has taken in is returned once more, with no events.
    """
    old = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(3, -1)
    parts = [(old[0].view("datetime64[us]"), old[1].view("datetime64[us]"), old[2])]
    for frame in frames:
        times = (frame[c].to_numpy("datetime64[us]") for c in ("session_start", "session_end"))
        parts.append((*times, frame["n_events"].to_numpy(np.int64)))
    start, end, n = joined_sessions(*(np.concatenate(p) for p in zip(*parts)))
    state.update((np.stack([start.view(np.int64), end.view(np.int64), n]).tobytes(),))
    place = np.searchsorted(parts[0][0], start)
    known = np.append(parts[0][0], np.datetime64("NaT"))[place] == start
    same = known & (np.append(old[2], 0)[place] == n)
    gone = ~np.isin(parts[0][0], start)
    yield pd.DataFrame(
        {
            "user_id": key[0],
            "session_start": np.concatenate((start[~same], parts[0][0][gone])),
            "session_end": np.concatenate((end[~same], parts[0][1][gone])),
            "n_events": np.concatenate((n[~same], np.zeros(gone.sum(), np.int64))),
        }
    )


def start_user_sessions(events: DataFrame, output: str, checkpoint: str, trigger=None):
    """Keep every user's sessions; each batch writes those it began, extended or joined.

    Spark's state store holds the sessions of each user, three numbers for each, however
    old they are, so an event is never too late.
    """
    sessions = (
        events.select(F.col("user_id").cast("long"), "ts")
        .where("user_id IS NOT NULL AND ts IS NOT NULL")
        .mapInPandas(_partial_sessions, SESSIONS)
        .groupBy("user_id")
        .applyInPandasWithState(_update_user, SESSIONS, "sessions binary", "update", GroupStateTimeout.NoTimeout)
    )
    writer = (
        sessions.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def user_sessions_result(spark: SparkSession, output: str, closed_only: bool = False) -> DataFrame:
    """The current sessions; with ``closed_only`` those that ended 30 minutes before the newest event."""
    updates = read_batches(spark, output, spark.createDataFrame([], SESSIONS).schema)
    sessions = latest_per_key(updates, ["user_id", "session_start"]).where("n_events > 0")
    if not closed_only:
        return sessions
    newest = F.lit(updates.agg(F.max("session_end")).first()[0]).cast("timestamp_ntz")
    return sessions.where(F.col("session_end") + F.expr("INTERVAL 30 MINUTES") <= newest)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Each user's sessions as events arrive; 30 quiet minutes end a session."""
    base = run_dir(spark, "stream_user_sessions")
    output = output or f"{base}/output"
    events = table_stream(spark, data_dir, "events")
    start_user_sessions(events, output, checkpoint or f"{base}/checkpoint").awaitTermination()
    return user_sessions_result(spark, output)


USER_SESSIONS_SQL = """
WITH timed AS (
  SELECT user_id, ts, coalesce(ts - lag(ts) OVER u >= INTERVAL 30 MINUTE, true) AS first
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW u AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM timed)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events
FROM numbered GROUP BY user_id, session
"""
HOURLY_EVENTS_SQL = """
SELECT date_trunc('hour', ts) AS hour, event_type, count(*) AS n_events FROM events GROUP BY ALL
"""
