"""Connected components, and joins in which a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.session import new_run_dir, shared_dir

#: A key that holds at least one row in this many counts as heavy.  There are
#: therefore at most this many heavy keys, whatever the size of the table.
HEAVY_SHARE = 1000


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """``df`` computed once, as a table in the session's shared folder.

    A checkpoint keeps what Spark has derived about its query, such as equal columns
    and partitionings.  In a loop of self-joins that doubles with each round, and
    planning soon takes longer than the work.  A table starts afresh.
    """
    path = new_run_dir(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group, even if a few keys hold most rows.

    ``groups`` has one row for each value of ``key``, with its number of rows
    in ``size``; it should be materialized, as it is read several times.  Keys
    with at least one row in ``HEAVY_SHARE`` number ``HEAVY_SHARE`` at most, so
    their groups are broadcast and their rows stay where they are.  All other
    rows are joined by a shuffle, in which no key is heavy.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.col(size) * HEAVY_SHARE >= total
    large = F.broadcast(groups.where(heavy))
    return rows.join(large, key).unionByName(
        rows.join(large.select(key), key, "left_anti").join(groups.where(~heavy), key)
    )


def _follow(moves: DataFrame, further: DataFrame) -> DataFrame:
    """``moves`` (node, to) continued by ``further`` where a target moves on."""
    on = further.select(F.col("node").alias("to"), F.col("to").alias("_next"))
    return moves.join(on, "to", "left").select("node", F.coalesce("_next", "to").alias("to"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component: node, component.

    ``links``: a, b (of the same, ordered type), in any direction, with repeats.
    Nodes without a link to another node are not in the result.

    Each round moves every node to a neighbour that comes first in a random order,
    if any comes before itself, follows the moves twice, and contracts the links.
    A constant share of the nodes disappears in each round, so the number of rounds
    grows with the logarithm of the largest component, whatever its shape.
    """
    different = F.col("a") != F.col("b")
    rest = store(links.select("a", "b").where(different).distinct())
    rounds: list[DataFrame] = []
    while not rest.isEmpty():

        def order(node: Column | str, number: int = len(rounds)) -> Column:
            node = F.col(node) if isinstance(node, str) else node
            return F.struct(F.xxhash64(F.lit(number), node).alias("order"), node.alias("node"))

        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("first"))
        moves = first.select("node", F.least("first", order("node"))["node"].alias("to"))
        moves = store(moves)
        moves = store(_follow(_follow(moves, moves), moves))
        rounds.append(moves)
        ends = moves.select(F.col("node").alias("a"), F.col("to").alias("_a"))
        half = rest.join(ends, "a").select(F.col("_a").alias("a"), "b")
        ends = moves.select(F.col("node").alias("b"), F.col("to").alias("_b"))
        rest = store(half.join(ends, "b").select("a", F.col("_b").alias("b")).where(different).distinct())
    if not rounds:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        found = _follow(rounds.pop(), found)
    found = store(found)
    smallest = found.groupBy("to").agg(F.min("node").alias("component"), F.count("*").alias("_n"))
    return attach(found, store(smallest), "to", "_n").select("node", "component")
