"""Packing of tokenized documents into as few training sequences of a fixed length as possible.

Only the number of pieces of each length matters for how to fill sequences,
and there are at most as many lengths as a sequence has tokens, whatever the
corpus holds.  So the search runs over those counts (bin completion): it takes
the longest piece left, lists the fillings of the rest of its sequence that no
other filling dominates, and uses one of them as often as the counts allow.
The best-fit solution is the first incumbent; a branch ends once its waste
shows that it can't save a sequence.  Spark then deals the pieces out: the
pieces of one length are numbered, and number ranges belong to fillings.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carflow.llm.bpe import encoder
from carflow.llm.tables import map_batches, materialize, slices
from carflow.session import shuffle_partitions

CAPACITY = 2048
END_OF_TEXT = 0
SEARCH_STEPS = 6_000
FILLINGS = 4  # branches for one longest piece

Filling = tuple[tuple[int, int], ...]  # (length, how many of it), the longest first
Plan = list[tuple[Filling, int]]  # with how many sequences are filled so


def _best_fit(counts: np.ndarray, room: int) -> list[int]:
    """Lengths that fill ``room``, each the longest that still fits."""
    left, chosen = counts.copy(), []
    while room and len(fits := np.flatnonzero(left[1:room + 1])):
        size = int(fits[-1]) + 1
        times = min(int(left[size]), room // size)
        chosen += [size] * times
        left[size] -= times
        room -= size * times
    return chosen


def _undominated(counts: np.ndarray, room: int) -> list[list[int]]:
    """Some fillings of ``room``, the least waste first: at most FILLINGS, one for each of the 64 longest first pieces.

    A piece that fills the room alone dominates all else.  A filling is
    dominated if another piece would still fit, or if one of its pieces could
    be swapped for a longer one that fits.
    """
    if counts[room] or not room:
        return [[room]] if room else [[]]
    found = {tuple(_best_fit(counts, room))}
    lengths = np.flatnonzero(counts[:room + 1])[::-1]
    lengths = lengths[lengths > 0]
    for first in lengths[:64]:  # the longest second piece, then the best third and fourth
        first = int(first)
        rest, left = room - first, counts.copy()
        left[first] -= 1
        if left[rest]:
            found.add((first, rest) if rest else (first,))
            continue
        seconds = np.flatnonzero(left[1:rest + 1]) + 1
        thirds = rest - seconds
        exact = seconds[(left[thirds] > (thirds == seconds)) & (seconds >= thirds)]
        found.add((first, int(exact[-1]), rest - int(exact[-1])) if len(exact) else (first, *_best_fit(left, rest)))
    good = []
    for filling in found:
        waste, used = room - sum(filling), np.bincount(filling, minlength=room + 1)
        spare = np.flatnonzero(counts[:room + 1] > used)
        swaps = any(((spare > x) & (spare <= x + waste)).any() for x in set(filling)) if waste else False
        if not swaps:
            good.append((waste, sorted(filling, reverse=True)))
    return [x for _, x in sorted(good, key=lambda x: (x[0], [-y for y in x[1]]))][:FILLINGS] or [_best_fit(counts, room)]


def least_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> int:
    """A bound from below on the sequences that ``counts[n]`` pieces of ``n`` tokens need.

    Pieces over half a sequence are never together.  Leave out pieces under a
    limit: those that only left-out pieces could join waste the rest of their
    sequence.  The bound is the best over all limits.
    """
    half = capacity // 2
    tokens = np.cumsum(counts * np.arange(len(counts)))
    pieces = np.cumsum(counts)
    limit = np.arange(1, half + 1)
    beside = pieces[capacity - limit] - pieces[half]
    room = beside * capacity - (tokens[capacity - limit] - tokens[half])
    small = tokens[half] - tokens[limit - 1]
    return int((pieces[-1] - pieces[half] + np.maximum(0, -((room - small) // capacity))).max())


def complete_bins(counts: np.ndarray, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> Plan:
    """How to fill sequences with ``counts[n]`` pieces of ``n`` tokens each; all pieces are placed.

    ``steps`` bounds the search for a better solution than the incumbent, not what is packed.
    """
    counts = np.concatenate([counts, np.zeros(max(0, capacity + 1 - len(counts)), np.int64)]).astype(np.int64)
    total = int((counts * np.arange(len(counts))).sum())
    least = least_sequences(counts, capacity)

    def apply(left: np.ndarray, filling: list[int]) -> tuple[Filling, int]:
        parts = tuple(sorted(((x, filling.count(x)) for x in set(filling)), reverse=True))
        times = min(int(left[x]) // n for x, n in parts)
        for x, n in parts:
            left[x] -= n * times
        return parts, times

    incumbent, left = [], counts.copy()
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        rest = _best_fit(left, capacity - longest)
        left[longest] += 1
        incumbent.append(apply(left, [longest, *rest]))
    best = sum(times for _, times in incumbent)
    # Each branch: what is left, its plan so far as a linked list, its sequences and waste.
    stack = [(counts, None, 0, 0)]
    while stack and steps and best > least:
        steps -= 1
        left, plan, used, waste = stack.pop()
        if -(-(total + waste) // capacity) >= best:
            continue
        if not left.any():
            best, incumbent = used, []
            while plan:
                plan, step = plan
                incumbent.append(step)
            continue
        longest = int(np.flatnonzero(left)[-1])
        others = left.copy()
        others[longest] -= 1
        for rest in reversed(_undominated(others, capacity - longest)):
            after = left.copy()
            parts, times = apply(after, [longest, *rest])
            stack.append((after, (plan, (parts, times)), used + times,
                          waste + times * (capacity - sum(x * n for x, n in parts))))
    return incumbent


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each document's tokens and an end-of-text id, cut into pieces of at most ``capacity``.

    Per piece: ``id_col``, piece, start, length and ids_crc32.  Only the first
    piece of a longer document is shorter than ``capacity``.  A null or empty
    text is one piece of one token.
    """
    key = docs.schema[id_col].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder(tokenizer).encode(batch.column(1))
        ids = np.insert(ids.astype("<u4"), offsets[1:], END_OF_TEXT)
        offsets = offsets + np.arange(len(offsets))
        sizes = np.diff(offsets)
        n_pieces = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), n_pieces)
        piece = slices(np.zeros_like(n_pieces), n_pieces)
        first = sizes - (n_pieces - 1) * capacity
        start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
        length = np.where(piece == 0, first[row], capacity)
        at = offsets[row] + start
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at + length, strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
            [id_col, "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select(id_col, text_col), run,
                       f"`{id_col}` {key}, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, each piece's place, to rows with a ``length`` of 1 to ``capacity``.

    ``pieces`` is read more than once and must give the same rows each time, as a written table does.
    """
    spark = pieces.sparkSession
    # Pieces of one length may be a large part of all, so they are numbered in parts.
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = pieces.select(*own).withColumn("_part", F.pmod(F.xxhash64(*own), F.lit(shuffle_partitions(spark))))
    sizes = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*own)) - 1
    numbered = dealt.withColumn("_number", number).join(sizes, ["length", "_part"]).withColumn(
        "_number", F.col("_number") + F.col("_before"))

    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    ranges, used, sequences = [], np.zeros_like(counts), 0
    for filling, times in complete_bins(counts, capacity):
        offset = 0
        for length, n in filling:
            ranges.append((length, int(used[length]), int(used[length]) + n * times, n, sequences, offset))
            used[length] += n * times
            offset += n * length
        sequences += times
    schema = "length long, _from long, _to long, _each long, _first long, _offset long"
    # A few ranges for each of at most ``capacity`` lengths, so this fits any broadcast.
    places = F.broadcast(spark.createDataFrame(ranges, schema))
    nth = F.col("_number") - F.col("_from")
    return (numbered.join(places, "length").filter("_number >= _from and _number < _to")
            .select(*own, (F.col("_first") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per piece of :func:`tokenized_pieces`, its sequence and its place there; sequences have no gaps.

    No documents give no rows; repeated rows are all packed; other columns are left out.
    """
    return pack_pieces(materialize(tokenized_pieces(docs, tokenizer, capacity, id_col, text_col), "pieces"), capacity)
