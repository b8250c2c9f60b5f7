"""Intermediate tables of a job, stored in the shared checkpoint folder.

Writing a step as Parquet cuts its lineage after one computation, and the
copy outlives lost executors.  Every job gets a folder of its own; a table is
removed as soon as the job drops it, and what is left goes when the
application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkaudit.session import checkpoint_dir


class StoredTables:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/linkaudit/{job}/{uuid.uuid4().hex}"
        fs, path = self._locate(self.root)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def _locate(self, name: str):
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def save(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Store ``df`` under ``name``, if asked in parts by a column, and
        return the stored copy."""
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path, partitionBy=by)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this job stored and no longer reads."""
        for name in names:
            fs, path = self._locate(f"{self.root}/{name}")
            fs.delete(path, True)
