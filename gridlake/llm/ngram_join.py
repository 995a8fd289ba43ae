"""Joining documents whose sets of word shingles are nearly equal.

Shingles are hashed into groups, and the number of shingles in each group makes a
set a point.  Two sets share at most the sum of their smaller counts, group by
group.  An R-tree over the points keeps the largest count of each group below every
node, so a whole subtree is left out when even its corner can't share enough with a
set.  Pairs that survive are verified on the sets themselves.

To spread the work, documents first get keys of which any two similar sets have one
in common (:mod:`gridlake.llm.shingles`).  Similar documents are therefore connected
through keys, and each connected part gets a tree of its own.  Parts with too many
shingles for one task are cut, and each two cuts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.common import attach, connected_components, materialize
from gridlake.llm.shingles import mixed, shared_keys, shingles

WORDS = 3
PERCENT = 90
#: Points below a node of the tree, and shingles compared in one task, about.
FAN_OUT = 16
TASK_SHINGLES = 2_000_000


class CountTree:
    """An R-tree over count vectors, packed in the order of set size."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts[:, 0], sizes))
        #: From the points to the root: upper corners and smallest sizes of the nodes.
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FAN_OUT:
            corners, least = self.levels[-1]
            starts = np.arange(0, len(corners), FAN_OUT)
            self.levels.append(
                (np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts))
            )

    def may_link(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """The points that can be as similar to a set as ``percent``, by their counts."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            shared = np.minimum(corners[nodes], counts).sum(axis=1, dtype="i8")
            nodes = nodes[(100 + percent) * shared >= percent * (size + least[nodes])]
            if depth:
                below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                nodes = below[below < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def linking_pairs(sets: list[np.ndarray], cuts: list[int], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    Two sets that are connected already are not compared again.  With two different
    ``cuts``, only sets of different cuts are compared.
    """
    sizes = np.array([len(s) for s in sets])
    groups = 1 << min(9, max(4, int(sizes.max()).bit_length() - 4))
    ids = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    group = (mixed(ids) >> np.uint64(32)) % np.uint64(groups)
    cells = owner * groups + group.astype("i8")
    counts = np.bincount(cells, minlength=len(sets) * groups).reshape(-1, groups).astype("i4")
    tree = CountTree(counts, sizes)
    known, ids = np.unique(ids, return_inverse=True)
    places = np.split(ids, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(known), dtype=bool)
    part = np.arange(len(sets))  # the connected part that each set is in
    cut, across = np.array(cuts), len(set(cuts)) > 1
    found = []
    for i in range(len(sets)):
        others = tree.may_link(counts[i], int(sizes[i]), percent)
        others = others[(others > i) & (part[others] != part[i]) & ((cut[others] != cut[i]) | (not across))]
        if not len(others):
            continue
        marked[places[i]] = True
        for j in others:
            if part[j] == part[i]:
                continue
            shared = np.count_nonzero(marked[places[j]])
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                found.append((i, int(j)))
                part[part == part[j]] = part[i]
        marked[places[i]] = False
    return found


def shingled(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and digest of the set (null: empty) of each document."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for text in batch.column(1):
                runs = shingles(text.as_py(), words)
                sizes.append(len(runs))
                # two sums of differently mixed shingles
                high, low = mixed(runs).sum(), mixed(mixed(runs) + np.uint64(1)).sum()
                digests.append(np.array([high, low]).tobytes() if len(runs) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest"])

    schema = "doc_id bigint, n_shingles bigint, digest binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, schema)


def document_keys(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The shared keys of each document: doc_id, extra (keys of the class it can do without), key.

    There are about as many keys as a fifth of the words or fewer, so they are worked out
    again where they are needed, not stored.
    """

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, extras, found = [], [], []
            for doc_id, text in zip(*batch.columns):
                for extra, some in shared_keys(shingles(text.as_py(), words), percent):
                    ids.append(doc_id.as_py())
                    extras.append(extra)
                    found.append(some)
            ends = np.cumsum([0, *map(len, found)], dtype="i4")
            flat = np.concatenate([np.zeros(0, dtype="u8"), *found]).view("i8")
            columns = [pa.array(ids, pa.int64()), pa.array(extras, pa.int32()), pa.ListArray.from_arrays(ends, flat)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "extra", "keys"])

    named = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    by_class = named.mapInArrow(keys, "doc_id bigint, extra int, keys array<bigint>")
    return by_class.select("doc_id", "extra", F.explode("keys").alias("key"))


def with_shared_keys(keyed: DataFrame) -> DataFrame:
    """``keyed`` where other rows have the same key, with their number n and ``first`` doc_id."""
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    return keyed.join(materialize(shared.where("n > 1")), "key")


def connected_by_keys(keyed: DataFrame) -> DataFrame:
    """The part of each document that shares a key with another: doc_id, part.

    Each document first leaves out its most common keys, as many as it can without
    losing a similar one.  Otherwise common shingles would connect most of a large table.
    """
    common_first = Window.partitionBy("doc_id", "extra").orderBy(F.desc("n"), "key")
    ranked = with_shared_keys(keyed).withColumn("rank", F.row_number().over(common_first))
    telling = materialize(ranked.where("rank > extra").select("doc_id", "key"))
    links = with_shared_keys(telling).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))


def similar_pairs(
    documents: DataFrame, candidates: DataFrame, words: int, percent: int
) -> DataFrame:
    """Links (a, b) between the documents of each part of ``candidates``.

    ``candidates``: doc_id, part, n_shingles; one document of each set.
    """
    sizes = candidates.groupBy("part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    cuts = F.ceil(F.col("size") / TASK_SHINGLES)
    parts = materialize(sizes.where("n > 1").select("part", "n", cuts.alias("cuts")))
    placed = attach(candidates, parts, "part", "n").withColumn(
        "cut", F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int")
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(placed, "doc_id")
    other = F.explode(F.sequence(F.lit(0), F.col("cuts").cast("int") - 1)).alias("other")
    spread = texts.select("doc_id", "text", "part", "cut", other).select(
        F.struct("part", F.least("cut", "other"), F.greatest("cut", "other")).alias("task"),
        "doc_id",
        "cut",
        "text",
    )

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, cuts, sets = None, [], [], []

        def found() -> pa.RecordBatch:
            pairs = linking_pairs(sets, cuts, percent) if len(ids) > 1 else []
            columns = [pa.array([ids[pair[side]] for pair in pairs], pa.int64()) for side in (0, 1)]
            return pa.RecordBatch.from_arrays(columns, ["a", "b"])

        for batch in batches:
            for at, doc_id, cut, text in zip(*batch.columns):
                if at != task:
                    yield found()
                    task, ids, cuts, sets = at, [], [], []
                ids.append(doc_id.as_py())
                cuts.append(cut.as_py())
                sets.append(shingles(text.as_py(), words))
        yield found()

    together = spread.repartition("task").sortWithinPartitions("task", "doc_id")
    return together.mapInArrow(links, "a bigint, b bigint")


def similar_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The groups of documents that links of ``percent`` similarity connect.

    A document's set has the distinct runs of ``words`` words, with A-Z in lower
    case; fewer words are one run.  Two documents link if their sets share at least
    ``percent`` of a hundred of all their shingles.  Null texts and texts without
    words have an empty set and link with nothing.

    Returns one row for each document: doc_id, n_shingles, component_id (the smallest
    doc_id of its group).  Rows with the same doc_id are in the same group.  A row
    without doc_id links only with equal sets.
    """
    sets = materialize(shingled(documents, words))
    same = sets.where("digest is not null").groupBy("digest", "n_shingles")
    same = materialize(same.agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    parts = connected_by_keys(document_keys(documents, words, percent))
    firsts = same.select(F.col("first").alias("doc_id"), "n_shingles")
    candidates = materialize(parts.join(firsts, "doc_id"))
    links = similar_pairs(documents, candidates, words, percent)
    groups = connected_components(links).withColumnRenamed("node", "first")
    named = same.join(groups, "first", "left").select(
        "digest", "n", F.coalesce("component", "first").alias("component_id")
    )
    full = attach(sets, materialize(named), "digest", "n")
    empty = sets.where("digest is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return full.select(columns).unionByName(empty.select(columns))


def drop_similar(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all columns.

    Documents without words all stay, and so do rows without doc_id.
    """
    groups = similar_groups(documents, words, percent)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti")
