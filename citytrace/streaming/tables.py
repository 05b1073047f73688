"""Result tables that micro-batches write to.

Each micro-batch is a partition (``batch_id=N``) of a Parquet table, written by
Spark's dynamic partition overwrite: a partition appears when its batch is
complete, and a retried batch replaces its own. The current row of a key is the
one of its latest batch. Where a table format with upserts is installed, write
there instead (see :mod:`citytrace.streaming.sinks`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH, HOUR = "batch_id", "hour"


def hour_of(time: str) -> Column:
    """Whole hours since the epoch."""
    return F.floor(F.unix_seconds(F.col(time)) / 3600).cast("bigint")


class ResultTable:
    """Rows by micro-batch; with a ``key``, the latest batch wins. With ``hourly``, rows lie apart by the hour of ``start_time``."""

    def __init__(self, path: str, schema: StructType, key: list[str] | None = None, hourly: bool = False):
        self.path, self.schema, self.key = path.rstrip("/"), schema, key
        self.parts = [HOUR, BATCH] if hourly else [BATCH]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as batch ``batch_id``."""
        rows = rows.select(*self.schema.names, F.lit(batch_id).cast("bigint").alias(BATCH))
        if HOUR in self.parts:
            rows = rows.withColumn(HOUR, hour_of("start_time"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.parts).parquet(self.path)

    def rows(self, spark: SparkSession, *folders: str) -> DataFrame:
        """All stored rows with their ``batch_id``, or those in some of the table's folders, such as ``batch_id=3``."""
        schema = StructType(self.schema.fields + [StructField(name, LongType()) for name in self.parts])
        reader = spark.read.schema(schema).option("basePath", self.path)
        try:
            return reader.parquet(*(f"{self.path}/{folder}" for folder in folders or [""]))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)  # no batch has had rows yet

    def current(self, rows: DataFrame) -> DataFrame:
        """Of ``rows``, the latest of each key."""
        if not self.key:
            return rows.select(*self.schema.names)
        values = [name for name in self.schema.names if name not in self.key]
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), BATCH).alias("_latest"))
        return latest.select(*(F.col(name) if name in self.key else F.col("_latest")[name].alias(name) for name in self.schema.names))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's current content."""
        return self.current(self.rows(spark))
