"""Intermediate results kept as tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import work_dir


class TableKeeper:
    """Writes DataFrames under a work folder of its own and returns the stored tables.

    Unlike a checkpoint, a stored table has a known size. Estimates of a checkpoint come from its
    plan, and over many rounds of joins they grow without bound. Shuffle files that only earlier
    steps needed are freed: Spark removes them once its driver has collected their handles.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.made = spark, work_dir(spark, name), 0

    def __call__(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.made}"
        df.write.parquet(path)
        self.made += 1
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def last(self, df: DataFrame) -> DataFrame:
        """Keep a final result, and remove the tables written on the way to it."""
        result = self(df)
        context = self.spark.sparkContext
        for number in range(self.made - 1):
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        return result
