"""Token ids of all documents in binary shards, with constant-time access by key.

Files of one store:

* ``shard-*.ids``: little-endian unsigned ids, one document after another in
  ascending ``doc_id`` order; 16 bits each if the vocabulary allows, else 32.
* ``keys-*.idx``: a minimal perfect hash of a share of the keys.  Its slots hold a
  fingerprint of the key, the shard, the first id in the shard, the number of ids and
  how many copies of the ``doc_id`` there are.
* ``indexes`` and ``shards`` (Parquet): the index files by number; for each shard its
  file, its ids and the ids of all shards before it.
* ``keys`` (Parquet): all keys, read only when all documents are wanted.
* ``store.json``: the number of indexes; written last, so a folder with it is complete.

A document's key is its ``doc_id`` and, for rows that repeat one, the number of the copy.
The key's hash names its index file, whose size is bounded, so finding a document takes
the same time in a store of any size.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.llm import perfect_hash
from hourglass.llm.common import column, read_documents, small_batches
from hourglass.llm.shingles import mix
from hourglass.llm.storage import open_file, write_bytes
from hourglass.llm.token_ids import encoder, vocabulary_path
from hourglass.session import run_dir

END_ID = 1
KEYS_PER_INDEX = 200_000

_ENTRY = np.dtype([("mark", "<u4"), ("shard", "<i4"), ("first", "<i8"), ("count", "<i8"),
                   ("copies", "<i4")])


_DESCRIPTION = "store.json"
_POSITIONS = (
    "doc_id long, copy int, shard int, file string, width int, first long, count long, copies int"
)


class TokenStore(NamedTuple):
    """Where a store lies and what it holds."""

    folder: str
    n_indexes: int
    keys: DataFrame  # doc_id, copy
    indexes: DataFrame  # index, index_file
    shards: DataFrame  # shard, file, width, n_ids, before


def _key_hashes(doc_ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return mix(mix(doc_ids.view(np.uint64)) + copies.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _write_shards(folder: str, vocabulary: str, end_id: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:05d}-{uuid.uuid4().hex}.ids"
        encode = encoder(vocabulary)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
        rows: list[pa.RecordBatch] = []

        def chunks() -> Iterator[bytes]:
            at, last, copy = 0, None, 0
            for batch in small_batches(batches, "text"):
                ids, bounds = encode.encode(column(batch, "text"))
                n = len(batch)
                yield np.insert(ids, bounds[1:], end_id).astype(f"<u{width}").tobytes()
                copies = np.zeros(n, np.int32)
                doc_ids = column(batch, "doc_id")
                for i, doc_id in enumerate(doc_ids.to_pylist()):
                    copy = copy + 1 if doc_id == last and last is not None else 0
                    copies[i], last = copy, doc_id
                counts = np.diff(bounds) + 1
                rows.append(
                    pa.RecordBatch.from_arrays(
                        [
                            doc_ids,
                            pa.array(copies),
                            pa.array(np.full(n, shard, np.int32)),
                            pa.array([name] * n),
                            pa.array(np.full(n, width, np.int32)),
                            pa.array(at + np.cumsum(counts) - counts),
                            pa.array(counts),
                        ],
                        ["doc_id", "copy", "shard", "file", "width", "first", "count"],
                    )
                )
                at += int(counts.sum())

        first = next(batches := iter(batches), None)
        if first is None:
            return
        head, rest = first, batches
        batches = (b for part in ([head], rest) for b in part)
        write_bytes(folder, name, chunks())
        table = pa.Table.from_batches(rows)
        # All copies of a document are in one task, one after another.
        firsts = np.flatnonzero(table.column("copy").to_numpy() == 0)
        runs = np.diff(np.append(firsts, len(table))).astype(np.int32)
        yield from table.append_column("copies", pa.array(np.repeat(runs, runs))).to_batches()

    return task


def _write_index(folder: str):
    def task(table: pa.Table) -> pa.Table:
        get = lambda name: table.column(name).to_numpy()
        keys = _key_hashes(get("doc_id"), get("copy"))
        levels = perfect_hash.build(keys)
        slots = perfect_hash.Slots(levels, len(keys)).find(keys)
        entries = np.zeros(len(keys), _ENTRY)
        for field, values in (
            ("mark", perfect_hash.fingerprints(keys)),
            ("shard", get("shard")),
            ("first", get("first")),
            ("count", get("count")),
            ("copies", get("copies")),
        ):
            entries[field][slots] = values
        out = io.BytesIO()
        for part in (np.array([len(keys), len(levels)], "<i8"), *levels, entries):
            np.save(out, part)
        index = int(get("index")[0])
        name = f"keys-{index:05d}-{uuid.uuid4().hex}.idx"
        write_bytes(folder, name, [out.getvalue()])
        return pa.table({"index": pa.array([index], pa.int64()), "index_file": [name]})

    return task


def _find(folder: str):
    """Positions of keys, from their index file."""

    def task(table: pa.Table) -> pa.Table:
        with open_file(folder, table.column("index_file")[0].as_py()) as source:
            data = io.BytesIO(source.read())
        n_keys, n_levels = np.load(data).tolist()
        levels = [np.load(data) for _ in range(n_levels)]
        entries = np.load(data)
        keys = _key_hashes(table.column("doc_id").to_numpy(), table.column("copy").to_numpy())
        slot = perfect_hash.Slots(levels, n_keys).find(keys)
        found = entries[np.maximum(slot, 0)]
        good = (slot >= 0) & (found["mark"] == perfect_hash.fingerprints(keys))
        table = table.select(["doc_id", "copy"]).filter(pa.array(good))
        for field in ("shard", "first", "count", "copies"):
            table = table.append_column(field, pa.array(np.ascontiguousarray(found[field][good])))
        return table

    return task


def _read_ids(folder: str):
    """Counts and checksums of the ids at the given positions."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            sums = []
            rows = zip(*(column(batch, c).to_pylist() for c in ("file", "width", "first", "count")))
            for file, width, first, count in rows:
                if file != name:
                    if source is not None:
                        source.close()
                    name, source = file, open_file(folder, file)
                ids = np.frombuffer(source.read_at(count * width, first * width), f"<u{width}")
                sums.append((len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            yield pa.RecordBatch.from_arrays(
                [
                    column(batch, "doc_id"),
                    column(batch, "start"),
                    pa.array([s[0] for s in sums], pa.int64()),
                    pa.array([s[1] for s in sums], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )
        if source is not None:
            source.close()

    return task


def _index_number(n_indexes: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(n_indexes))


def write_token_store(
    docs: DataFrame,
    folder: str | None = None,
    vocabulary: str | None = None,
    end_id: int = END_ID,
) -> TokenStore:
    """Encode every whole text of ``docs``, append ``end_id`` and write shards and index
    to a new ``folder``, by default one in the session's shared folder.

    Null and empty texts hold the end id alone.  Rows that repeat a ``doc_id`` are
    stored one after another and numbered; rows without a ``doc_id`` are left out,
    as nothing could ask for them.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = (folder or run_dir(spark, "token_store")).rstrip("/")
    vocabulary = vocabulary or vocabulary_path()
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A text is compressed in the shuffle and tokenised after it, once.
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .where("doc_id IS NOT NULL")
        .repartitionByRange(n, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(_write_shards(folder, vocabulary, end_id), _POSITIONS).write.parquet(
        f"{folder}/keys"
    )
    rows = spark.read.schema(_POSITIONS).parquet(f"{folder}/keys")
    n_indexes = max(1, -(-rows.count() // KEYS_PER_INDEX))
    # One row for each shard: a running total in shard order gives the ids before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (
        rows.groupBy("shard", "file", "width")
        .agg(F.sum("count").alias("n_ids"))
        .withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
        .write.parquet(f"{folder}/shards")
    )
    (
        rows.withColumn("index", _index_number(n_indexes))
        .groupBy("index")
        .applyInArrow(_write_index(folder), "index long, index_file string")
        .write.parquet(f"{folder}/indexes")
    )
    write_bytes(folder, _DESCRIPTION, [json.dumps({"n_indexes": n_indexes}).encode()])
    return open_token_store(spark, folder)


def open_token_store(spark: SparkSession, folder: str) -> TokenStore:
    """A store that :func:`write_token_store` wrote, in this session or an earlier one."""
    folder = folder.rstrip("/")
    with open_file(folder, _DESCRIPTION) as source:
        n_indexes = json.loads(source.read())["n_indexes"]
    return TokenStore(
        folder,
        n_indexes,
        spark.read.schema(_POSITIONS).parquet(f"{folder}/keys").select("doc_id", "copy"),
        spark.read.schema("index long, index_file string").parquet(f"{folder}/indexes"),
        spark.read.schema(
            "shard int, file string, width int, n_ids long, before long"
        ).parquet(f"{folder}/shards"),
    )


def _positions(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Where the documents with the given ``doc_id`` and ``copy`` lie; unknown keys drop out."""
    return (
        keys.withColumn("index", _index_number(store.n_indexes))
        .join(F.broadcast(store.indexes), "index")
        .groupBy("index")
        .applyInArrow(
            _find(store.folder),
            "doc_id long, copy int, shard int, first long, count long, copies int",
        )
    )


def read_token_store(store: TokenStore, keys: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of the documents with the ``doc_id`` values of
    ``keys`` (by default all), each found through the index and read from its shard.

    Null, repeated and unknown values of ``keys`` add nothing.
    """
    if keys is None:
        found = _positions(store, store.keys)
    else:
        asked = keys.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
        firsts = _positions(store, asked.withColumn("copy", F.lit(0)))
        others = firsts.where("copies > 1").select(
            "doc_id", F.explode(F.expr("sequence(1, copies - 1)")).alias("copy")
        )
        found = firsts.unionByName(_positions(store, others))
    n = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        found.join(F.broadcast(store.shards), "shard")
        .withColumn("start", F.col("before") + F.col("first"))
        .repartitionByRange(n, "start")
        .sortWithinPartitions("start")
        .mapInArrow(
            _read_ids(store.folder), "doc_id long, start long, n_tokens long, ids_crc32 long"
        )
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a keyed store and read every document back."""
    return read_token_store(write_token_store(read_documents(spark, data_dir)))
