"""Short codes for vectors: product quantisation with memoised grid cells.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry in a codebook.  To find that entry, a part is first placed in a cell of a coarse
grid.  From the least and greatest distance between the cell's box and each entry
follows which entries can be nearest to anything in the box: those whose least
distance doesn't exceed the smallest greatest distance.  They are remembered for the
cell, and only they are compared with its parts exactly.

All arithmetic is on integers, so codes don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import attach, materialize
from gridlake.llm.vectors import integers, usable

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Cells that a worker remembers for each part, and vectors compared at once.
REMEMBERED = 20_000
AT_ONCE = 2048


class Codebook:
    """The entries for one part of the vectors, with the cells met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        #: Narrow cells leave few entries to compare, wide ones are shared by more parts.
        self.width = max(1, int(entries.std(axis=0).mean() / 4))
        self.known: dict[bytes, np.ndarray] = {}

    def not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries may be nearest to a point in its box."""
        least = most = np.zeros((len(cells), len(self.entries)), dtype="i8")
        for axis in range(cells.shape[1]):
            steps, at = np.unique(cells[:, axis], return_inverse=True)
            low, entry = steps[:, None] * self.width, self.entries[:, axis]
            high = low + self.width - 1
            least = least + (np.maximum(0, np.maximum(low - entry, entry - high)) ** 2)[at]
            most = most + (np.maximum(np.abs(entry - low), np.abs(high - entry)) ** 2)[at]
        return least <= most.min(axis=1, keepdims=True)

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """For each part, which entries its cell leaves to compare."""
        cells = np.ascontiguousarray(parts // self.width)
        rows = cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel()
        _, first, cell_of = np.unique(rows, return_index=True, return_inverse=True)
        keys = [rows[i].tobytes() for i in first]
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(range(len(keys)))
        if new:
            found = np.packbits(self.not_dominated(cells[first[new]]), axis=1)
            self.known.update(zip((keys[i] for i in new), found))
        packed = np.stack([self.known[key] for key in keys])
        return np.unpackbits(packed, axis=1, count=len(self.entries)).astype(bool)[cell_of]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (of equally near ones, the first) and its squared distance."""
        part, entry = np.nonzero(self.candidates(parts))
        distance = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.searchsorted(part, np.arange(len(parts)))
        best = np.minimum.reduceat(distance * len(self.entries) + entry, starts)
        return best % len(self.entries), best // len(self.entries)


def _cut(vectors: np.ndarray) -> np.ndarray:
    """Vectors as (rows, PARTS, width); zeros fill up a length that PARTS doesn't divide."""
    missing = -vectors.shape[1] % PARTS
    return np.pad(vectors, ((0, 0), (0, missing))).reshape(len(vectors), PARTS, -1)


def _encoded(
    batches: Iterable[pa.RecordBatch], column: str, length: int, codebooks: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with their parts, the entry nearest to each part and its distance."""
    books = [Codebook(entries) for entries in codebooks]
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            rows = batch.slice(start, AT_ONCE)
            parts = _cut(integers(rows.column(column), length))
            found = [book.nearest(parts[:, i]) for i, book in enumerate(books)]
            codes, errors = (np.stack(x, axis=1) for x in zip(*found))
            yield rows, parts, codes, errors


def _sums(column: str, length: int, codebooks: np.ndarray) -> Callable:
    """One task's number and sum of the parts nearest to each entry."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = codebooks.shape
        counts, sums = np.zeros(shape[:2], dtype="i8"), np.zeros(shape, dtype="i8")
        for _, parts, codes, _ in _encoded(batches, column, length, codebooks):
            for i in range(PARTS):
                np.add.at(sums[i], codes[:, i], parts[:, i])
                counts[i] += np.bincount(codes[:, i], minlength=shape[1])
        part, entry = np.nonzero(counts)
        totals = pa.ListArray.from_arrays(
            np.arange(len(part) + 1, dtype="i4") * shape[2], sums[part, entry].ravel()
        )
        columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), totals]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    return add_up


def fit_codebooks(vectors: DataFrame, key: str, vector: str, length: int) -> np.ndarray:
    """Codebooks (part, entry, position) after ``ROUNDS`` rounds over all vectors.

    They start from the vectors with the smallest keys.  Each round replaces an entry by
    the mean, rounded down, of the parts nearest to it; unused entries stay.
    """
    least = [r[0] for r in vectors.select(key).where(F.col(key).isNotNull()).orderBy(key).limit(ENTRIES).collect()]
    first = vectors.where(F.col(key) <= least[-1]) if least else vectors
    rows = first.orderBy(F.asc_nulls_last(key), vector).select(vector).limit(ENTRIES).toArrow()
    codebooks = _cut(integers(rows.column(0).combine_chunks(), length)).swapaxes(0, 1)
    width = codebooks.shape[2]
    totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
    for _ in range(ROUNDS):
        summed = vectors.select(vector).mapInArrow(
            _sums(vector, length, codebooks), "part long, entry long, n long, sums array<bigint>"
        )
        codebooks = codebooks.copy()
        for part, entry, n, *sums in summed.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
            codebooks[part, entry] = [s // n for s in sums]
    return codebooks


def compress(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Codes of all usable vectors (see :func:`gridlake.llm.vectors.usable`).

    Returns for each: the key, code (two hex digits for each part), error (squared
    distance to the coded vector), label_error (error summed over rows with the same
    label; null is a label too) and codebooks_sha256, which names the codebooks.  Rows
    with the same key are coded each by itself; rows without a key are coded but don't
    start a codebook unless no row has one.  An empty table gives an empty result.
    """
    kept, length = usable(vectors.select(key, label, vector), vector)
    kind = vectors.schema[key].dataType.simpleString()
    if not length:
        schema = f"`{key}` {kind}, code string, error long, label_error long, codebooks_sha256 string"
        return vectors.sparkSession.createDataFrame([], schema)
    codebooks = fit_codebooks(kept, key, vector, length)

    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, found, errors in _encoded(batches, "_vector", length, codebooks):
            text = pa.array([bytes(row).hex() for row in found.astype("u1")], pa.string())
            columns = [rows.column("_key"), rows.column("_label"), text, pa.array(errors.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["_key", "_label", "code", "error"])

    named = kept.select(
        F.col(key).alias("_key"), F.struct(F.col(label).alias("label")).alias("_label"), F.col(vector).alias("_vector")
    )
    schema = f"_key {kind}, _label struct<label: {vectors.schema[label].dataType.simpleString()}>, code string, error long"
    coded = materialize(named.mapInArrow(codes, schema))
    by_label = coded.groupBy("_label").agg(F.sum("error").alias("label_error"), F.count("*").alias("_n"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return attach(coded, materialize(by_label), "_label", "_n").select(
        F.col("_key").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
