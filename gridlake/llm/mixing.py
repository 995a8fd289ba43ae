"""Mixing document sources to target weights.

Every document gets a hash-random key.  Within each source, documents are sorted
by key, and distributed prefix sums of their sizes tell how many words come
before each.  The source's budget is cut exactly there: whole epochs first, then
the documents before the cut, and a share of the document on the cut.  The mixed
documents are whole: that on the cut is taken if this comes nearer to the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.common import attach, free_name, materialize

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Documents that are sorted and summed in one task, about.
ROWS_PER_PART = 50_000
#: Another seed gives another random order.
SEED = 42

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """Each source's share of the mix, in words.

    ``sizes``: source, n_documents, source_size; one row for each source.  Sources
    take the weights in turn, in code point order with null last.  The mix is as
    large as all sources together.  A target stops at ``max_epochs`` times its
    source's size, and what lies above goes to the other sources by weight.

    Adds target.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sizes.select(
        "*",
        F.get(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"),
        (F.col("source_size") * max_epochs).alias("most"),
    )
    # Sources reach their limit in the order of limit by weight.  ``level`` is the
    # target for a weight of 1 if all sources before have reached theirs.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(everything) - F.coalesce(before, F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(rest))
    free = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    level = F.first(free, ignorenulls=True).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(level * F.col("weight"), F.col("most")))
    return levels.withColumn("target", target).drop("weight", "most", "level")


def mixing_plan(
    documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """How much of each document the mix takes.

    Returns one row for each document: doc_id, source, size (its words; none for a
    null text), source_size, target (words that the mix takes of its source),
    epochs (times that it is taken whole) and extra (words taken once more).  The
    same documents always give the same plan.
    """
    text = F.coalesce("text", F.lit(""))
    sized = materialize(
        documents.select(
            "doc_id",
            F.struct("source").alias("key"),  # a struct, as null doesn't equal null
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64(F.lit(SEED), "doc_id", text).alias("order"),
        )
    )
    sources = sized.groupBy("key").agg(
        F.count("*").alias("n_documents"), F.sum("size").alias("source_size")
    )
    targets = source_targets(sources.withColumn("source", F.col("key.source")), weights, max_epochs)
    rows = attach(sized, materialize(targets), "key", "n_documents")
    # keys are uniform, so equal ranges of keys hold about as many documents
    n_parts = F.ceil(F.col("n_documents") / ROWS_PER_PART)
    part = F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * n_parts)
    ranged = rows.withColumn("part", F.least(part, n_parts - 1))
    parts = materialize(ranged.groupBy("key", "part").agg(F.sum("size").alias("part_size")))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "key", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_start")
    )
    within = (
        Window.partitionBy("key", "part")
        .orderBy("order", "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = ranged.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    budget, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    cut = budget % whole - F.col("part_start") - F.col("inside")
    return placed.join(starts, ["key", "part"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.floor(budget / whole).alias("epochs"),
        F.greatest(F.lit(0), F.least("size", cut)).alias("extra"),
    )


def mix(
    documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """The mixed documents: each as often as :func:`mixing_plan` takes it.

    Has the columns of ``documents``, and every text is whole.  The one document of a
    source that lies on the cut is taken once more if at least half of it lies before
    the cut, so a source misses its target by half a document at most.  Documents
    without words are left out, as they add nothing to the mix.  Rows with the same
    doc_id must be equal.
    """
    once_more = F.when((F.col("extra") > 0) & (2 * F.col("extra") >= F.col("size")), 1).otherwise(0)
    key, copies, copy = (free_name(documents, name) for name in ("_id", "_copies", "_copy"))
    plan = mixing_plan(documents, weights, max_epochs).where("size > 0").select(
        F.col("doc_id").alias(key), (F.col("epochs") + once_more).cast("int").alias(copies)
    )
    plan = plan.where(F.col(copies) > 0).dropDuplicates([key])
    rows = documents.join(plan, documents["doc_id"].eqNullSafe(plan[key]))
    repeated = rows.withColumn(copy, F.explode(F.sequence(F.lit(1), copies)))
    return repeated.select(*documents.columns)
