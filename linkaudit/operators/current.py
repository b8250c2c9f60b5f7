"""Current decision per (instance, source) across report snapshots.

A snapshot is the date in the report's file name.  The newest snapshot wins,
whatever the order in which files arrive; ties go to the later received
time, then the later line, then the greater file name.  The choice is a
``max`` over a struct, which is commutative, associative and idempotent, so
merging files one by one in any order, or merging the same file twice,
gives the same table as one pass over everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import instance_of, snapshot_of, strip_space

KEY = ["instance", "source_id"]
VALUES = ["target_id", "candidates", "decision", "reviewer"]
COLUMNS = KEY + ["snapshot"] + VALUES + ["file_name"]


def keyed_decisions(reports: DataFrame) -> DataFrame:
    """Report rows with instance, snapshot and stripped source; rows without
    instance or snapshot are skipped."""
    rows = reports.select(
        instance_of("file_name").alias("instance"), strip_space("source_id").alias("source_id"),
        snapshot_of("file_name").alias("snapshot"), "received_at", "line_no", "file_name", *VALUES)
    return rows.where(F.col("instance").isNotNull() & F.col("snapshot").isNotNull())


def reduce_current(keyed: DataFrame) -> DataFrame:
    """One row per key: the greatest (snapshot, received_at, line_no,
    file_name).  Combines map-side, so hot keys are pre-reduced."""
    best = F.max(F.struct("snapshot", "received_at", "line_no", "file_name", *VALUES)).alias("b")
    out = keyed.groupBy(*KEY).agg(best)
    return out.select(*KEY, *[F.col("b")[c].alias(c) for c in
                              ["snapshot", "received_at", "line_no", "file_name"] + VALUES])


def current_decisions(reports: DataFrame) -> DataFrame:
    """The current-decision table of a set of report rows."""
    return reduce_current(keyed_decisions(reports))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, store: str) -> list[int]:
    """Completed versions of a stored table (folders with a _SUCCESS mark)."""
    fs, root, jvm = _fs(spark, store)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _newest_parts(spark: SparkSession, store: str) -> list[str]:
    """The folder of every instance in the newest version that holds it."""
    newest = {}
    for version in _versions(spark, store):
        fs, folder, _ = _fs(spark, f"{store}/version={version}")
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("instance="):
                newest[name] = f"{store}/version={version}/{name}"
    return sorted(newest.values())


def read_current(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored current-decision table, or None before the first row."""
    parts = _newest_parts(spark, store)
    if not parts:
        return None
    found = spark.read.option("basePath", store).parquet(*parts).drop("version")
    return found.withColumn("instance", F.col("instance").cast("string"))


def upsert_current(spark: SparkSession, store: str, reports: DataFrame) -> DataFrame:
    """Merge report rows into the stored table, for batches and streams alike.

    A merge writes a new version that holds only the instances of these
    reports; the others stay where they are.  A run stopped half-way leaves
    an incomplete version, which readers ignore and the rerun overwrites;
    merging the same reports again changes no row.  Older versions are left
    in place for jobs that still read them.
    """
    new = current_decisions(reports)
    existing = read_current(spark, store)
    merged = new
    if existing is not None:
        touched = keyed_decisions(reports).select("instance").distinct()
        merged = reduce_current(existing.join(touched, "instance", "left_semi").unionByName(new))
    target = f"{store}/version={max(_versions(spark, store), default=0) + 1}"
    merged.repartition("instance", "source_id").write.mode("overwrite").partitionBy("instance").parquet(target)
    stored = read_current(spark, store)
    return new if stored is None else stored
