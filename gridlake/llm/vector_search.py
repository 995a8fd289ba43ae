"""Exact search for the vectors with the largest inner products.

Fagin's threshold algorithm: for each dimension the vectors are sorted by their
component.  A query reads all these lists side by side, each from the end that suits
the sign of its own component, and scores every vector it meets in full.  No vector
that it hasn't met can score more than the components last read would give together.
When that bound is below the k-th best score, the search ends.

Vectors are spread over blocks with lists of their own.  Each block meets all queries,
which pass through it one batch at a time, and the best of all blocks are put together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.vectors import integers, usable

#: Vectors in a block: at most about so many, and at least if there are blocks for all cores.
MOST_ROWS, LEAST_ROWS = 200_000, 4_000
#: Places that a query reads in each list before it first looks at the bound.
FIRST_STEP = 16


class SortedLists:
    """A block of vectors with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that places sort like ids
        self.ids, vectors = ids[order], vectors[order]
        largest = int(np.abs(vectors).max(initial=0))
        exact = vectors.shape[1] * largest**2 < 2**53  # then floating point gives the same sums, faster
        self.vectors = vectors.astype("f8") if exact else vectors
        self.lists = np.argsort(self.vectors, axis=0).astype("i4")
        self.sorted = np.take_along_axis(self.vectors, self.lists, axis=0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own, equal scores by id."""
        n, query = len(self.ids), query.astype(self.vectors.dtype)
        down = query > 0
        dimensions = np.flatnonzero(query)
        met = self.ids == query_id
        places, scores = np.zeros(0, dtype="i8"), np.zeros(0, dtype=self.vectors.dtype)
        depth, step = 0, FIRST_STEP
        while depth < n:
            until = min(n, depth + step)
            ahead = self.lists[depth:until, dimensions[~down[dimensions]]]
            behind = self.lists[n - until : n - depth, dimensions[down[dimensions]]]
            new = np.zeros(n, dtype=bool)
            new[ahead] = new[behind] = True
            if not len(dimensions):
                new[:] = True  # all scores are 0
            new = np.flatnonzero(new & ~met)
            met[new] = True
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if len(scores) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                places, scores = places[scores >= least], scores[scores >= least]
                kept = np.lexsort((places, -scores))[:k]
                places, scores = places[kept], scores[kept]
            last = np.where(down, self.sorted[n - until], self.sorted[until - 1])
            if met.all() or (len(scores) == k and last @ query < scores.min()):
                break
            depth, step = until, 2 * step
        order = np.lexsort((places, -scores))
        return self.ids[places[order]], scores[order].astype("i8")


def top_scores(
    vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, its own id left out.

    Components count as floor(1024 * component).  Returns query_id, rank (from 1), vec_id,
    score; equal scores are ranked by id, and a query has fewer rows if there are fewer
    vectors.  Unusable vectors (see :func:`gridlake.llm.vectors.usable`) and rows without
    an id take no part.  Rows with the same id are candidates each by itself; of query rows
    with the same id, the one with the greatest vector asks.
    """
    named = vectors.select(
        F.col(key).cast("long").alias("_id"), F.col(vector).alias("_vector"), is_query.alias("_asks")
    )
    kept, length = usable(named.where("_id is not null"), "_vector")
    spark = vectors.sparkSession
    rows = kept.count()
    blocks = max(-(-rows // MOST_ROWS), min(rows // LEAST_ROWS, 2 * spark.sparkContext.defaultParallelism), 1)
    block = F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int")
    queries = kept.where("_asks").groupBy("_id").agg(F.max("_vector").alias("_vector"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = kept.select(block.alias("block"), F.lit(False).alias("asks"), "_id", "_vector").unionByName(
        queries.select(everywhere.alias("block"), F.lit(True).alias("asks"), "_id", "_vector")
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, found, lists = None, [], [], None
        for batch in batches:
            place = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
            keys, values = batch.column(2).to_numpy(), integers(batch.column(3), length)
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                of, asks = divmod(int(place[start]), 2)
                if of != at:
                    at, ids, found, lists = of, [], [], None
                if not asks:
                    ids.append(keys[start:stop])
                    found.append(values[start:stop])
                    continue
                if lists is None:
                    vectors = np.concatenate(found) if found else np.zeros((0, length), dtype="i8")
                    lists = SortedLists(np.concatenate([np.zeros(0, dtype="i8"), *ids]), vectors)
                    ids, found = [], []
                answers = [lists.best(keys[i], values[i], k) for i in range(start, stop)]
                asked = np.repeat(keys[start:stop], [len(a) for a, _ in answers])
                columns = [asked, *(np.concatenate(x) for x in zip(*answers))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    together = met.repartition(blocks, "block").sortWithinPartitions("block", "asks")
    best = together.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
