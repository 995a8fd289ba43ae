"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed number of bytes.  Sorting the distinct
blocks by (digest, content) gives each an integer name: its digest, and its
rank among the blocks that share this digest.  Adjacent names are then paired,
and each distinct pair gets a name in the same way, level by level, until one
name is left of every document.  Two documents with as many blocks have the
same last name exactly if their texts are equal, whatever the digest does.

A name follows from the block alone, so names needn't travel back to the rows:
only distinct blocks are shuffled, and copies are combined before that.  Ranks
are looked up only where a digest really is shared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.common import ascii_lower, attach, free_name, materialize

BLOCK_BYTES = 4096

Digest = Callable[[Column], Column]


def shared_digests(rows: DataFrame, items: str, digest: Digest) -> DataFrame | None:
    """Ranks (from 1) of the items whose digest another item has too, if any.

    ``items`` is an array column.  Returns digest, item, rank.
    """
    # the outer form, as Spark would compute the array once more to drop empty ones
    seen = rows.select(F.explode_outer(items).alias("item")).distinct()
    seen = seen.select(digest(F.col("item")).alias("digest"), "item")
    clashes = materialize(seen.groupBy("digest").count().where("count > 1").select("digest"))
    if clashes.isEmpty():
        return None
    by_content = Window.partitionBy("digest").orderBy("item")
    return seen.join(clashes, "digest").withColumn("rank", F.row_number().over(by_content))


def name_items(rows: DataFrame, items: str, digest: Digest) -> DataFrame:
    """``rows`` with the array ``items`` replaced by the array ``names``.

    ``rows`` has a unique ``row``.  A name is a struct of digest and rank.
    """
    ranks = shared_digests(rows, items, digest)
    if ranks is None:
        named = F.transform(items, lambda x: F.struct(digest(x).alias("digest"), F.lit(0).alias("rank")))
        return rows.withColumn("names", named).drop(items)
    rows = materialize(rows)  # row numbers must be the same below and in the result
    named = (
        rows.select("row", F.posexplode_outer(items).alias("at", "item"))
        .withColumn("digest", digest(F.col("item")))
        .join(ranks, ["digest", "item"], "left")
        .select("row", "at", F.struct("digest", F.coalesce("rank", F.lit(0)).alias("rank")).alias("name"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("at", "name")))
    arrays = named.groupBy("row").agg(F.transform(in_order, lambda x: x["name"]).alias("names"))
    return rows.drop(items).join(arrays, "row")


def text_identities(
    documents: DataFrame, digest: Digest = F.xxhash64, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row for each document: row, doc_id, text_sha256 and its ``identity``.

    Texts are compared with A-Z in lower case; null counts as empty.
    """
    data = ascii_lower(F.coalesce("text", F.lit(""))).cast("binary")
    lowered = documents.select("doc_id", data.alias("data"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("data"), F.lit(1)), F.lit(block_bytes))
    blocks = lowered.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("data", 256).alias("text_sha256"),
        F.transform(starts, lambda at: F.substring("data", at, F.lit(block_bytes))).alias("blocks"),
    )
    rows = materialize(
        name_items(blocks, "blocks", digest).withColumn("n_blocks", F.size("names"))
    )
    while rows.where(F.size("names") > 1).limit(1).count():
        pairs = F.transform(
            F.sequence(F.lit(1), F.size("names"), F.lit(2)),
            lambda i: F.struct(F.get("names", i - 1).alias("first"), F.get("names", i).alias("second")),
        )
        paired = rows.where(F.size("names") > 1).withColumn("pairs", pairs).drop("names")
        named = name_items(paired, "pairs", digest).select(*rows.columns)
        rows = materialize(rows.where(F.size("names") == 1).unionByName(named))
    identity = F.struct("n_blocks", F.get("names", F.lit(0)).alias("name")).alias("identity")
    return rows.select("row", "doc_id", "text_sha256", identity)


def exact_groups(documents: DataFrame, digest: Digest = F.xxhash64) -> DataFrame:
    """Which document stays of each group of equal texts.

    Returns one row for each document: doc_id, keep_id (the largest doc_id of
    its group), group_size, kept, text_sha256.  Of rows that repeat the largest
    doc_id one is kept; a null doc_id counts as the smallest.  An empty table
    gives no rows.  Other columns of ``documents`` are not looked at.
    """
    rows = text_identities(documents, digest)
    groups = materialize(
        rows.groupBy("identity").agg(
            F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
        )
    )
    return attach(rows, groups, "identity", "group_size").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents that :func:`exact_groups` keeps, with all their columns.

    Of rows with equal doc_id and text, one stays.
    """
    kept = exact_groups(documents).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha")
    )
    sha = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))).cast("binary"), 256)
    own = free_name(documents, "_sha")
    rows = documents.withColumn(own, sha)
    same = rows["doc_id"].eqNullSafe(kept["_kept_id"]) & (rows[own] == kept["_kept_sha"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", own]).drop(own)
