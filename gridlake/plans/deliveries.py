"""Facts that remember every delivery, so that a faulty one can be taken back.

The log keeps one row for each key and source file.  Readers see the row of the greatest
file that has not been withdrawn, so a fact falls back to its earlier deliveries by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gridlake.operators.dimensions import sized_broadcast
from gridlake.plans.fact_log import FactLog, winners

WITHDRAWN = "name string, src_file string"


class DeliveryLog(FactLog):
    """A :class:`FactLog` whose source files can be withdrawn.

    A withdrawn file stays withdrawn: a mended delivery needs a name of its own.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str], partitions: list[str]):
        super().__init__(spark, path, schema, [*key, "src_file"], partitions)
        self.fact_key = key
        fields = [schema[c] for c in dict.fromkeys([*partitions, *key])]
        told = [StructField("change", StringType()), StructField("old_value", DoubleType()), StructField("new_value", DoubleType())]
        self.change_schema = StructType(fields + told)
        spark.createDataFrame([], WITHDRAWN).write.mode("ignore").parquet(f"{path}/withdrawn")

    def withdrawn(self) -> DataFrame:
        """The files that no longer count, with the name of their withdrawal."""
        return self.spark.read.schema(WITHDRAWN).parquet(f"{self.path}/withdrawn")

    def _rows(self, base: str | None, included: dict[str, int]) -> DataFrame:
        gone = self.withdrawn().select("src_file").distinct()
        return super()._rows(base, included).join(sized_broadcast(gone, gone.count()), "src_file", "left_anti")

    def deliveries(self) -> DataFrame:
        """One row for each key and source file that counts."""
        return super().read()

    def read(self) -> DataFrame:
        """One row for each key: that of the greatest file, then of the latest time."""
        _, base, included = self._latest()
        return winners(self._rows(base, included), self.fact_key, self.columns)

    def withdraw(self, name: str, files: DataFrame) -> DataFrame:
        """Take the files in column ``src_file`` out, and tell which facts that changes.

        The changes are written first.  Then one small file names the withdrawn files; it
        appears at once, so readers see all of the withdrawal or nothing.  After a stop, the
        same call completes it; once completed, the call only returns the changes again.

        Columns: the key and the partitions, change ('removed' or 'replaced'), old_value,
        new_value (NULL if removed).  A fact whose file is withdrawn is told even if its value
        stays equal.
        """
        report = f"{self.path}/withdrawals/{name}"
        if self.withdrawn().where(F.col("name") == name).isEmpty():
            _, base, included = self._latest()
            self._report(self._changes(self._rows(base, included), files), report)
            self._take_out(name, files)
        return self.spark.read.schema(self.change_schema).parquet(report)

    def _changes(self, rows: DataFrame, files: DataFrame) -> DataFrame:
        gone = files.select("src_file").distinct().withColumn("gone", F.lit(True))
        flagged = rows.join(sized_broadcast(gone, gone.count()), "src_file", "left")
        # only variables and months that a withdrawn file reaches are compared
        touched = flagged.where("gone").select(*self.partitions).distinct()
        near = flagged.join(F.broadcast(touched), self.partitions, "left_semi")
        order = F.struct("src_file", "time")
        key = list(dict.fromkeys([*self.partitions, *self.fact_key]))
        left = F.struct(F.col("gone").isNull().alias("stays"), "src_file", "time")
        compared = near.groupBy(*key).agg(
            F.max_by(F.struct("value", "gone"), order).alias("old"),
            F.max_by(F.struct("value", "gone"), left).alias("new"),
        )
        change = F.when(F.col("new.gone"), "removed").otherwise("replaced")
        return compared.where("old.gone").select(
            *key, change.alias("change"), F.col("old.value").alias("old_value"),
            F.when(F.col("new.gone").isNull(), F.col("new.value")).alias("new_value"),
        )

    def _report(self, changes: DataFrame, path: str) -> None:
        changes.write.mode("overwrite").parquet(path)

    def _take_out(self, name: str, files: DataFrame) -> None:
        noted = files.select(F.lit(name).alias("name"), "src_file").distinct()
        noted.coalesce(1).write.mode("append").parquet(f"{self.path}/withdrawn")
