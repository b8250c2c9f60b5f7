"""From delivered files to stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import strip_space
from linkaudit.sources import delivery, marcxml
from linkaudit.sources.stored import StoredTables

#: The side table of registry records that aren't well-formed.
DAMAGED = "damaged_records"


def _store_dumps(records: DataFrame, out: str) -> None:
    """Intact registry records as ``authority_records``, damaged ones with
    their raw text as ``damaged_records``; each dump is parsed once."""
    store = StoredTables(records.sparkSession, "dumps")
    damaged = F.col("parsed._damaged").isNotNull()
    parsed = store.save(records.withColumn("raw", F.when(damaged, F.col("raw"))), "records")
    for name, table in ((delivery.RECORDS, marcxml.intact_records(parsed)), (DAMAGED, marcxml.damaged_records(parsed))):
        table.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    store.drop("records")


def load_registry_dumps(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Store the records of all registry dumps in ``folder``, and return the
    damaged ones, which have to be fetched again: (file_name, position, id)."""
    records = delivery.read_records(spark, delivery.recognise_files(spark, folder))
    if records is None:
        raise FileNotFoundError(f"no registry dump in {folder}")
    _store_dumps(records, out)
    return spark.read.parquet(f"{out}/{DAMAGED}.parquet").select("file_name", "position", "id")


def load_delivery(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Store all delivered files of ``folder`` as tables under ``out``, which
    the other jobs can then read, and list what each file gave.

    (layout, file_name, n_rows, n_ids): the stored table, and the rows and
    distinct ids in it.  A file without rows is listed with zeros.  Nothing is
    stored if a file has no known layout or lacks a required column.
    """
    files = delivery.recognise_files(spark, folder)
    keys = {layout.table: F.col(layout.key) for layout in delivery.LAYOUTS}
    number = F.filter("controlfield", lambda field: field["tag"] == "001")
    keys[delivery.RECORDS] = strip_space(F.try_element_at(number, F.lit(1))["value"])
    for name, table in delivery.read_tables(spark, files).items():
        table.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    records = delivery.read_records(spark, files)
    if records is not None:
        _store_dumps(records, out)
    counts = reduce(DataFrame.unionAll, (
        spark.read.parquet(f"{out}/{name}.parquet").select("file_name", keys[name].alias("id")).groupBy("file_name").agg(
            F.count("*").alias("n_rows"), F.count_distinct(F.when(F.col("id") != "", F.col("id"))).alias("n_ids"))
        for name in sorted({f.table for f in files})))
    listed = spark.createDataFrame([(f.table, f.name) for f in files], "layout string, file_name string")
    return listed.join(counts, "file_name", "left").fillna(0, ["n_rows", "n_ids"]).select("layout", "file_name", "n_rows", "n_ids")
