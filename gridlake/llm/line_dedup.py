"""Removal of lines that many documents share, with levelled sorted runs.

The state is a set of runs.  A run is a table of line keys, partitioned and
sorted by key, with the number of documents that hold a line and the largest
of their ids.  Documents arrive in batches, the largest ids first.  Each batch

1. is merge-anti-joined with the runs: a line that enough later documents hold
   is settled, and nothing more needs to be known about it, and
2. adds its remaining lines as a run of its own.

As soon as a level holds ``FAN_IN`` runs, they are compacted into one run of the
next level.  So a line key is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import ascii_lower, attach, materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
FAN_IN = 2

#: A line's key is a 128-bit digest, in two halves.
KEY = ["high", "low"]


class LineRuns:
    """The levelled runs of all batches so far."""

    def __init__(self, partitions: int, settled_at: int = MIN_DOCUMENTS):
        self.partitions = partitions
        self.settled_at = settled_at
        self.levels: list[list[DataFrame]] = []

    def _sorted_run(self, rows: DataFrame) -> DataFrame:
        """Add up entries with the same key; joins with it need no new shuffle."""
        run = rows.groupBy(*KEY).agg(
            F.sum("n_documents").alias("n_documents"), F.max("last_id").alias("last_id")
        )
        return materialize(run.repartition(self.partitions, *KEY).sortWithinPartitions(*KEY))

    def add(self, batch: DataFrame) -> None:
        """Add a batch (KEY, doc_id; each pair once) of smaller ids than before."""
        for run in (r for level in self.levels for r in level):
            batch = batch.join(run.where(F.col("n_documents") >= self.settled_at), KEY, "left_anti")
        self._push(0, batch.select(*KEY, F.lit(1).alias("n_documents"), F.col("doc_id").alias("last_id")))

    def _push(self, level: int, rows: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self._sorted_run(rows))
        if len(self.levels[level]) >= FAN_IN:
            together = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._push(level + 1, together)

    def entries(self) -> DataFrame:
        """All keys with their number of documents and largest id."""
        runs = [r for level in self.levels for r in level]
        return runs[0] if len(runs) == 1 else self._sorted_run(reduce(DataFrame.unionByName, runs))


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """The lines of at least ``min_chars`` characters: doc_id, text_key, at, KEY."""
    lines = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.posexplode_outer(F.split(F.col("text"), "\n")).alias("at", "line"),
    )
    stripped = ascii_lower(F.btrim("line", F.lit(" \t\n\x0b\f\r")))
    long_enough = lines.withColumn("line", stripped).where(F.char_length("line") >= min_chars)
    return long_enough.select(
        "doc_id",
        "text_key",
        "at",
        F.xxhash64("line").alias("high"),
        F.xxhash64(F.lit(1), "line").alias("low"),
    )


def shared_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Keys found in ``min_documents`` or more: KEY, n_documents, last_id."""
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = LineRuns(partitions, min_documents)
    held = lines.select(*KEY, "doc_id").distinct()
    cuts = [i / BATCHES for i in range(BATCHES - 1, 0, -1)]
    bounds = lines.agg(F.percentile_approx("doc_id", cuts)).first()[0] or []
    above = None
    for bound in [*dict.fromkeys(bounds), None]:
        batch = F.lit(True) if bound is None else F.col("doc_id") > bound
        if above is not None:
            batch = batch & (F.col("doc_id").isNull() | (F.col("doc_id") <= above))
        runs.add(held.where(batch))
        above = bound
    return runs.entries().where(F.col("n_documents") >= min_documents)


def drop_shared_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Documents without the lines that ``min_documents`` or more of them hold.

    Lines are compared without white space at both ends and with A-Z in lower
    case.  A shared line stays in the document with the largest doc_id that
    holds it, as often as it stands there.  Lines of fewer than ``min_chars``
    characters always stay.

    Returns one row for each document: doc_id, text (the lines that stay), n_lines
    (before dropping) and n_dropped.  A null or empty text has one empty line.
    Rows with the same doc_id count as one document; a null doc_id counts as the
    smallest.  Other columns of ``documents`` are not looked at.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = materialize(line_keys(texts, min_chars))
    shared = materialize(shared_lines(lines, min_documents).withColumn("key", F.struct(*KEY)).drop(*KEY))
    held = lines.withColumn("key", F.struct(*KEY)).drop(*KEY)
    dropped = (
        attach(held, shared, "key", "n_documents")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_set("at").alias("drop"))
    )
    same = texts["doc_id"].eqNullSafe(dropped["_id"]) & (F.xxhash64("text") == dropped["_key"])
    split = texts.join(dropped, same, "left").select(
        "doc_id", "text", F.split("text", "\n").alias("lines"), "drop"
    )
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(every, F.col("drop")), lambda at: F.get("lines", at))
    return split.select(
        "doc_id",
        F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )
