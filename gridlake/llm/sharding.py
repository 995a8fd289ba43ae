"""Shards of near equal size by histogram sort.

Rows have a sort key, and every partition first sorts its own keys.  To find the
keys that cut the table into parts of equal size, a set of candidate boundaries
(probes) is looked up in the sorted keys, and the exact number of bytes and rows
between them is added up over all partitions.  The counts narrow each cut down to
the interval between two probes, where the next round places its probes, until
every cut is good enough.  Only then are the documents themselves exchanged, once,
straight to their final part, and put in order there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.common import materialize

#: Parts may differ from their exact size by this share.
TOLERANCE = 0.001
#: Probes for each open cut in a round.
PROBES = 32
#: Shards with more rows or bytes are put in order in several parts.
ROWS_PER_PART = 1_000_000
BYTES_PER_PART = 256_000_000


def place(key: Column, boundaries: np.ndarray) -> Column:
    """Number of ``boundaries`` (ascending) that are at or below ``key``."""

    @F.arrow_udf("int")
    def places(keys: pa.Array) -> pa.Array:
        found = np.searchsorted(boundaries, keys.to_numpy(zero_copy_only=False), side="right")
        return pa.array(found.astype("int32"))

    return places(key)


def histogram(rows: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Bytes and rows between ``boundaries`` (ascending): place, size, n.

    ``rows``: key, size; sorted by key in each partition, so that only the boundaries
    are searched for.  Place i lies below boundary i; places without rows are left out.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, counts = np.zeros((2, len(boundaries) + 1), dtype="int64")
        for batch in batches:
            keys, size = (batch.column(name).to_numpy() for name in ("key", "size"))
            ends = np.array([0, *np.searchsorted(keys, boundaries), len(keys)])
            counts += np.diff(ends)
            sizes += np.diff(np.concatenate([[0], np.cumsum(size)])[ends])
        (used,) = counts.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, sizes[used], counts[used])], ["place", "size", "n"])

    found = rows.select("key", "size").mapInArrow(count, "place long, size long, n long")
    return found.groupBy("place").agg(F.sum("size").alias("size"), F.sum("n").alias("n"))


@dataclass
class Cut:
    """The interval of keys that holds a cut, and what lies below both ends."""

    target: float
    low: int
    high: int
    bytes_below: tuple[int, int]
    rows_below: tuple[int, int]

    def is_open(self, tolerance: float) -> bool:
        far = self.bytes_below[1] - self.bytes_below[0] > tolerance
        return far and self.rows_below[1] - self.rows_below[0] > 1 and self.high - self.low > 1

    def best(self) -> tuple[int, int]:
        """The end nearer to the target, and the rows below it."""
        upper = self.bytes_below[1] - self.target < self.target - self.bytes_below[0]
        return (self.high, self.rows_below[1]) if upper else (self.low, self.rows_below[0])


def balanced_cuts(rows: DataFrame, parts: int) -> list[tuple[int, int]]:
    """``parts - 1`` ascending keys that cut ``rows`` into parts of equal size.

    ``rows``: key (long, not null), size; sorted by key in each partition, and
    materialized, as it is read in each round.  Returns each key with the number of rows below it.  Rows with the
    same key are never parted.
    """
    low, high, total, n = rows.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*")).first()
    if not n:
        return [(0, 0)] * (parts - 1)
    cuts = [Cut(total * i / parts, low, high + 1, (0, total), (0, n)) for i in range(1, parts)]
    while todo := [c for c in cuts if c.is_open(TOLERANCE * total / parts)]:
        steps = range(1, PROBES + 1)
        probes = sorted({c.low + (c.high - c.low) * i // (PROBES + 1) for c in todo for i in steps})
        boundaries = np.array(probes, dtype="int64")
        sizes, counts = np.zeros((2, len(probes) + 1), dtype="int64")
        for at, size, count in histogram(rows, boundaries).collect():  # at most one row more than probes
            sizes[at], counts[at] = size, count
        below, rows_below = np.cumsum(sizes).tolist(), np.cumsum(counts).tolist()
        for c in todo:
            first = np.searchsorted(boundaries, c.low, side="right")
            last = np.searchsorted(boundaries, c.high, side="left")
            for i in range(first, last):
                if below[i] <= c.target:
                    c.low, c.bytes_below = probes[i], (below[i], c.bytes_below[1])
                    c.rows_below = rows_below[i], c.rows_below[1]
                else:
                    c.high, c.bytes_below = probes[i], (c.bytes_below[0], below[i])
                    c.rows_below = c.rows_below[0], rows_below[i]
                    break
    return [c.best() for c in cuts]


def shard(documents: DataFrame, shards: int) -> DataFrame:
    """Every document in its shard, so that all shards hold nearly as many bytes.

    A document's size is the UTF-8 bytes of its text (none for null) plus one.
    Documents are ordered by a hash of their text, then of their doc_id: copies
    lie together, and a group is parted only where a shard is full.  Rows equal
    in both stay together.

    Returns the documents, moved to the place that they have in their shard: doc_id,
    text, size, shard (from 0) and slot (the place, without gaps, from 0).
    """
    half = 32
    by_text = F.shiftleft(F.shiftright(F.xxhash64("text"), half), half)
    by_id = F.shiftrightunsigned(F.xxhash64("doc_id"), half)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    keyed = documents.select("doc_id", "text", size.alias("size"), by_text.bitwiseOR(by_id).alias("key"))
    keys = materialize(keyed.select("key", "size").sortWithinPartitions("key"))
    n, total = keys.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    parts_each = 1 + max(n // (shards * ROWS_PER_PART), total // (shards * BYTES_PER_PART))
    cuts = balanced_cuts(keys, shards * parts_each)
    starts = [0, *(below for _, below in cuts)]
    offsets = [below - starts[i - i % parts_each] for i, below in enumerate(starts)]
    part = place(F.col("key"), np.array([key for key, _ in cuts], dtype="int64"))
    moved = keyed.withColumn("part", part).repartitionById(shards * parts_each, F.col("part"))
    in_part = Window.partitionBy("part").orderBy("key", "doc_id")
    placed = moved.withColumn("slot", F.row_number().over(in_part) - 1)
    offset = F.get(F.lit(np.array(offsets, dtype="int64")), F.col("part"))
    return placed.select(
        "doc_id",
        "text",
        "size",
        F.floor(F.col("part") / parts_each).cast("int").alias("shard"),
        (F.col("slot") + offset).alias("slot"),
    )
