"""Writers for result sets: bucket CSVs, partner exports, review tables, and
stored tables reused across runs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.session import checkpoint_dir

CSV_OPTIONS = {
    "header": "true", "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_by: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as UTF-8 CSV (values are not trimmed)."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def write_nothing(like: DataFrame, path: str) -> None:
    """Replace what ``path`` holds by no file at all."""
    # A write by partitions makes files only for rows; a plain one would leave a header.
    write_csv(like.withColumn("_none", F.lit(0)).limit(0), path, partition_by="_none")


def write_buckets(buckets: DataFrame, path: str, column: str = "bucket",
                  skip_empty: Iterable[str] = ()) -> None:
    """One CSV folder per bucket value (``path/bucket=<name>``), in one pass.

    Buckets with no rows produce no folder, which is how the ``skip_empty``
    buckets are left out; the argument documents which ones callers rely on.
    """
    del skip_empty
    write_csv(buckets, path, partition_by=column)


def write_tables(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> None:
    """Write several named result tables under ``path/<name>``."""
    for name, df in tables.items():
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(f"{path}/{name}")
        else:
            writer.format(fmt).save(f"{path}/{name}")


def write_categories(rows: DataFrame, path: str, categories: Iterable[str],
                     column: str = "category") -> None:
    """One table per category (``path/<category>``), every category written
    even when empty.

    The rows are computed once: they are first stored under the shared
    checkpoint folder, partitioned by category, and each category table is
    copied from its own partition.  The staging folder is removed at the end.
    """
    spark = rows.sparkSession
    staging = f"{checkpoint_dir(spark)}/linkaudit/categories/{uuid.uuid4().hex}"
    rows.write.partitionBy(column).parquet(staging)
    stored = spark.read.schema(rows.schema).parquet(staging)
    for cat in categories:
        stored.where(F.col(column) == cat).drop(column).write.mode("overwrite").parquet(f"{path}/{cat}")
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(staging)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A text that changes with any file under ``paths``: its name, size or
    time.  The files themselves aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([*paths])
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]} files, {row[1]}"


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                refresh: bool = False, fmt: str = "parquet", inputs: Sequence[str] = (),
                options: dict[str, str] | None = None) -> DataFrame:
    """Reuse the table stored at ``path`` unless ``refresh`` is asked, it is
    missing, or files under ``inputs`` differ from those it was built from;
    otherwise build it, store it and read the stored copy back, so that later
    steps start from the stored table instead of the lineage."""
    # Readers of the table pass over names with an underscore.  The note is written last: without it, the table is built anew.
    note = f"{path}/_inputs"
    now = fingerprint(spark, inputs) if inputs else None
    if not refresh and path_exists(spark, path):
        if now is None or (path_exists(spark, note) and [r["value"] for r in spark.read.text(note).collect()] == [now]):
            return spark.read.format(fmt).load(path)
    build().write.mode("overwrite").format(fmt).options(**options or {}).save(path)
    if now is not None:
        spark.createDataFrame([(now,)], "value string").coalesce(1).write.mode("overwrite").text(note)
    return spark.read.format(fmt).load(path)
