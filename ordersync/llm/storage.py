"""Intermediate tables that survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ordersync.session import ensure_work_dir


class Scratch:
    """Parquet tables in a folder of this run's own, under the cluster's shared folder.

    A table is written once and read back, so what is random or costly to
    compute isn't computed again when an executor is lost.  `release` removes
    tables that nothing will read any more.
    """

    def __init__(self, spark):
        self.spark = spark
        self.root = f"{ensure_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
        self.made: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` and return the table read back."""
        path = f"{self.root}/{name}-{len(self.made)}"
        df.write.parquet(path)
        self.made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self, *names: str) -> None:
        """Remove tables that `keep` wrote under these names."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
