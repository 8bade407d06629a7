"""Shared storage for a job: checkpoints, saved models, reports and stream state.

On a cluster every executor must see the same folder, so the location is the
one the session already names in ``spark.checkpoint.dir``.  Nothing here picks a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import count, takewhile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails clearly when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/hourglass/{job}/{uuid.uuid4().hex}"


def _folder(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def _versions(base: str, name: str) -> Iterator[str]:
    """``<base>/<name>``, then ``<name>-2``, ``<name>-3`` and so on."""
    first = f"{base.rstrip('/')}/{name}"
    yield first
    for number in count(2):
        yield f"{first}-{number}"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _folder(spark, path)
    return fs.exists(folder)


def fresh_path(spark: SparkSession, base: str, name: str) -> str:
    """Where to save the next version of ``name``: the first of its paths that is free.

    An earlier version is superseded, never removed, so jobs that still read it go
    on working; :func:`latest_path` finds the newest one.
    """
    return next(path for path in _versions(base, name) if not _exists(spark, path))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Note that everything under ``path`` is written."""
    fs, marker = _folder(spark, f"{path}/_SUCCESS")
    fs.create(marker, True).close()


def latest_path(spark: SparkSession, base: str, name: str) -> str:
    """The newest complete version of ``name``; half-written ones are passed over."""
    versions = takewhile(lambda path: _exists(spark, path), _versions(base, name))
    complete = [path for path in versions if _exists(spark, f"{path}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no complete {name} under {base}")
    return complete[-1]
