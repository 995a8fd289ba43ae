"""Embedding vectors as exact integers, which several vector operations share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are counted in steps of one part in this many.
SCALE = 1024


def usable(vectors: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector can be compared with the others, and the length of all of them.

    Left out are null vectors, those with null or non-finite components, empty ones, and
    those of another length than most vectors have (of equally common lengths, the
    shorter counts).  The length of an empty table is 0.
    """
    finite = F.forall(vector, lambda x: (x > float("-inf")) & (x < float("inf")))
    whole = vectors.where(finite & (F.size(vector) > 0))
    lengths = whole.groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    length = most.length if most else 0
    return whole.where(F.size(vector) == length), length


def integers(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of ``length`` finite components as rows of floor(SCALE * component)."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    if len(flat) and np.abs(flat).max() * SCALE >= 2**28:
        raise ValueError("vectors have components of 262,144 or more; scale them down first")
    return np.floor(SCALE * flat).astype("i8").reshape(-1, max(length, 1))
