"""Packing documents into training sequences of a fixed length.

Documents are encoded, those longer than a sequence are cut, and the pieces are
dealt at random into blocks that one task packs.  There, best fit by decreasing
length makes a first packing; then a local search moves single pieces, exchanges
one for one and two for one between underfull sequences.  Each step makes a fuller
sequence fuller and an emptier one emptier, so the sum of squared fills rises and
sequences run empty.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import column, read_documents, small_batches, written
from hourglass.llm.token_ids import encoder, vocabulary_path
from hourglass.operators.parallel import spread

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 0
BLOCK_PIECES = 100_000
_PASSES = 6

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(vocabulary: str, size: int, separator: int):
    """Pieces of the encoded texts."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in small_batches(batches, "text"):
            ids, bounds = encode.encode(column(batch, "text"))
            ids = np.insert(ids, bounds[1:], separator).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                for piece, start in enumerate(range(low, high, size)):
                    stop = min(high, start + size)
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start - low)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(ids[start:stop]))
            yield pa.RecordBatch.from_arrays(
                [
                    column(batch, "doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (starts, lengths, sums)),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return task


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of positions, by best fit in order of decreasing length."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        n = lengths[item]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = size, len(bins)
            bins.append([item])
        if room > n:
            by_room[room - n].append(at)
            rooms |= 1 << (room - n)
    return bins


def improve(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Local search between underfull bins; returns the bins that are not empty."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    for _ in range(_PASSES):
        open_bins = sorted((b for b in range(len(bins)) if 0 < fill[b] < size), key=fill.__getitem__)
        if sum(size - fill[b] for b in open_bins) < size:
            break  # the rooms together do not hold one more bin
        changed = False
        # The emptiest bins give; lengths they hold are found by one bit operation.
        givers = open_bins[: max(1, len(open_bins) // 4)]
        where: dict[int, list[tuple[int, int]]] = defaultdict(list)
        held = 0
        for b in givers:
            for item in bins[b]:
                where[lengths[item]].append((b, item))
                held |= 1 << lengths[item]
        home = {item: b for b in givers for item in bins[b]}

        def largest(low: int, high: int, taker: int) -> tuple[int, int] | None:
            """The longest piece of a giver with low < length <= high."""
            nonlocal held
            while high > low:
                some = held & ((1 << (high + 1)) - 1)
                n = some.bit_length() - 1
                if n <= low:
                    return None
                options = where[n]
                while options and home.get(options[-1][1]) != options[-1][0]:
                    options.pop()
                if not options:
                    held ^= 1 << n
                elif options[-1][0] != taker and fill[options[-1][0]] <= fill[taker]:
                    return options[-1]
                else:
                    high = n - 1
            return None

        def put(item: int, source: int, target: int) -> None:
            nonlocal held
            bins[source].remove(item)
            bins[target].append(item)
            fill[source] -= lengths[item]
            fill[target] += lengths[item]
            if target in giving:
                home[item] = target
                where[lengths[item]].append((target, item))
                held |= 1 << lengths[item]
            else:
                home.pop(item, None)

        giving = set(givers)
        for taker in reversed(open_bins):
            if taker in giving:
                break
            while 0 < (room := size - fill[taker]):
                move = largest(0, room, taker)
                best = (lengths[move[1]], None, [move]) if move else (0, None, [])
                for out in bins[taker]:
                    n = lengths[out]
                    one = largest(n + best[0], n + room, taker)
                    if one:
                        best = (lengths[one[1]] - n, out, [one])
                    if best[0] == room:
                        break
                    # Two for one: the longest that leaves space, then what fills the rest.
                    first = largest(0, n + room - 1, taker)
                    if first:
                        rest = n + room - lengths[first[1]]
                        second = next(
                            (
                                (first[0], i)
                                for i in sorted(bins[first[0]], key=lengths.__getitem__, reverse=True)
                                if i != first[1] and lengths[i] <= rest
                            ),
                            None,
                        )
                        if second and lengths[first[1]] + lengths[second[1]] - n > best[0]:
                            best = (lengths[first[1]] + lengths[second[1]] - n, out, [first, second])
                gain, out, taken = best
                if gain <= 0:
                    break
                giver = taken[0][0]
                for b, item in taken:
                    put(item, b, taker)
                if out is not None:
                    put(out, taker, giver)
                changed = True
        if not changed:
            break
        # What the givers still hold is packed anew, which may need fewer bins.
        left = [item for b in givers for item in bins[b]]
        for b in givers:
            bins[b], fill[b] = [], 0
        anew = best_fit([lengths[i] for i in left], size)
        for b, items in zip(givers, anew):
            bins[b] = [left[i] for i in items]
            fill[b] = sum(lengths[i] for i in bins[b])
        for items in anew[len(givers):]:
            bins.append([left[i] for i in items])
            fill.append(sum(lengths[i] for i in bins[-1]))
    return [b for b in bins if b]


def _pack(size: int):
    def task(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        lengths = table.column("length").to_pylist()
        short = [i for i, n in enumerate(lengths) if n < size]
        own = [lengths[i] for i in short]
        bins = [[short[i] for i in b] for b in improve(best_fit(own, size), own, size)]
        bins += [[i] for i, n in enumerate(lengths) if n == size]
        sequence = np.zeros(len(lengths), np.int64)
        offset = np.zeros(len(lengths), np.int64)
        for number, items in enumerate(bins):
            at = 0
            for item in items:
                sequence[item], offset[item] = (block << 32) + number, at
                at += lengths[item]
        return (
            table.drop_columns(["block"])
            .append_column("sequence_id", pa.array(sequence))
            .append_column("offset", pa.array(offset))
        )

    return task


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    size: int = SEQUENCE_LENGTH,
    separator: int = SEPARATOR_ID,
) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``size`` ids.

    A document is its token ids and then ``separator``; null and empty texts are the
    separator alone.  Only documents longer than ``size`` are cut, into pieces of
    ``size`` ids and a rest.  Returns ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``; a sequence's pieces follow each other without gaps from
    offset 0.  Repeated rows are packed as often as they occur; other columns are ignored.
    """
    vocabulary = vocabulary or vocabulary_path()
    pieces = written(
        spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
            _cut(vocabulary, size, separator), _PIECES
        ),
        "packing",
        "pieces",
    )
    blocks = max(1, round(pieces.count() / BLOCK_PIECES))
    # A block gets a random share, so all blocks hold the same mix of lengths.
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))
    return (
        pieces.withColumn("block", block)
        .groupBy("block")
        .applyInArrow(_pack(size), f"{_PIECES}, sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few 2048-token training sequences as possible."""
    return pack_documents(read_documents(spark, data_dir))
