"""Facts as a log of batches, which a crash at any moment leaves whole.

Every batch has a folder of its own, partitioned like the stored facts, and never touches
another one.  A batch that runs again replaces only its own files.  A key may be in several
batches; readers take the row of the greatest source file, then of the latest time.

Compaction puts batches together in a new folder, the base, and then notes in ``versions``
which batches it stands for.  The note is one small file that appears at once, so readers see
either the old state or the new one.  Folders that the latest note has replaced are no longer
read, and can be deleted when no query uses them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH = [StructField("log_source", StringType()), StructField("log_batch", LongType())]
VERSION = "version long, base string, included map<string, long>"


def winners(candidates: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Per key, the whole winning row (greatest src_file, then latest time)."""
    # columns that depend on the key alone (like ym) ride along with it
    fixed = key + [c for c in columns if c not in key and c not in ("value", "src_file", "time")]
    carried = [c for c in ("value", "src_file", "time") if c not in key]
    best = F.max_by(F.struct(*carried), F.struct("src_file", "time")).alias("w")
    return candidates.groupBy(*fixed).agg(best).select(*fixed, "w.*").select(*columns)


class FactLog:
    """A fact table below ``path`` that grows by batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str], partitions: list[str]):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = schema.fieldNames()
        self.key = key
        self.partitions = partitions
        empty = spark.createDataFrame([], StructType(BATCH + schema.fields))
        empty.write.mode("ignore").partitionBy("log_source", "log_batch", *partitions).parquet(f"{path}/batches")
        empty.select("log_source", "log_batch").write.mode("ignore").parquet(f"{path}/commits")
        spark.createDataFrame([], VERSION).write.mode("ignore").parquet(f"{path}/versions")

    def laid_out(self, candidates: DataFrame) -> DataFrame:
        """The winners among ``candidates``, sorted by cell or region.

        Rows are exchanged once: those of a stored partition and a band (10 degrees of latitude,
        or an eighth of the keys) meet in a task, which finds the winners and can write them.
        """
        inside = [c for c in self.key if c not in self.partitions]
        band = F.floor(F.col("latitude") / 10) if "latitude" in self.key else F.pmod(F.hash(*inside), F.lit(8))
        near = candidates.withColumn("band", band).repartition(*self.partitions, "band")
        facts = winners(near, [*self.key, "band"], self.columns)
        return facts.sortWithinPartitions(*self.partitions, *inside)

    def _put(self, candidates: DataFrame, path: str) -> None:
        self.laid_out(candidates).write.mode("overwrite").partitionBy(*self.partitions).parquet(path)

    def _commit(self, source: str, number: int) -> None:
        row = self.spark.createDataFrame([(source, number)], StructType(BATCH))
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def add(self, batch: DataFrame, source: str, number: int) -> None:
        """Add batch ``number`` of a source; adding it again changes nothing.

        ``batch`` may have several rows for a key.  Its winners are found before they are written.
        """
        self._put(batch, f"{self.path}/batches/log_source={source}/log_batch={number}")
        self._commit(source, number)

    def _latest(self) -> tuple[int, str | None, dict[str, int]]:
        notes = self.spark.read.schema(VERSION).parquet(f"{self.path}/versions")
        row = notes.orderBy(F.desc("version")).first()
        return (row.version, row.base, row.included) if row else (0, None, {})

    def _rows(self, base: str | None, included: dict[str, int]) -> DataFrame:
        """The base, and the batches that it doesn't stand for."""
        schema = StructType(BATCH + self.schema.fields)
        later = self.spark.read.schema(schema).parquet(f"{self.path}/batches")
        for source, number in included.items():
            later = later.where((F.col("log_source") != source) | (F.col("log_batch") > number))
        if base is None:
            return later
        stored = self.spark.read.schema(self.schema).parquet(f"{self.path}/{base}")
        return later.unionByName(stored, allowMissingColumns=True)

    def read(self) -> DataFrame:
        """One row for each key.  Filters on the key's columns reach the files."""
        _, base, included = self._latest()
        return winners(self._rows(base, included), self.key, self.columns)

    def compact(self) -> None:
        """Put the base and all finished batches together in a new base.

        A source numbers its batches upwards and finishes one before the next, so the last
        finished one tells which to include.  Only one compaction may run at a time.
        """
        version, base, included = self._latest()
        commits = self.spark.read.schema(StructType(BATCH)).parquet(f"{self.path}/commits")
        ends = {r.log_source: r.end for r in commits.groupBy("log_source").agg(F.max("log_batch").alias("end")).collect()}
        rows = self._rows(base, included)
        finished = F.col("log_source").isNull()  # rows of the base
        for source, number in ends.items():
            finished = finished | ((F.col("log_source") == source) & (F.col("log_batch") <= number))
        new = f"bases/{uuid.uuid4().hex[:12]}"
        self._put(rows.where(finished), f"{self.path}/{new}")
        self._note(version + 1, new, ends)

    def _note(self, version: int, base: str, included: dict[str, int]) -> None:
        row = self.spark.createDataFrame([(version, base, included)], VERSION)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
