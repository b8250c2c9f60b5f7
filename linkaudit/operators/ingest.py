"""Loading of delivered reports into one stored report table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import instance_of, strip_space

REPORT_TABLE_COLUMNS = ["kind", "instance", "file_name", "line_no", "source_id", "target_id", "candidates",
                        "decision", "target_repo", "source_heading", "target_heading", "reviewer", "valid"]
REPORT_FIELDS = ["target_id", "candidates", "decision", "target_repo", "source_heading", "target_heading",
                 "reviewer"]


def report_table(established: DataFrame, pending: DataFrame) -> DataFrame:
    """Established and pending rows in one table with kind, instance and a
    validity flag (source id, stripped, is 18 ASCII digits)."""
    def shape(df, kind):
        cols = {c: (F.col(c) if c in df.columns else F.lit(None).cast("string")) for c in REPORT_FIELDS}
        return df.select(F.lit(kind).alias("kind"), instance_of("file_name").alias("instance"), "file_name",
                         "line_no", "source_id", *[v.alias(k) for k, v in cols.items()])

    both = shape(established, "established").unionByName(shape(pending, "pending"))
    valid = F.coalesce(strip_space("source_id").rlike("^[0-9]{18}$"), F.lit(False))
    return both.withColumn("valid", valid).select(*REPORT_TABLE_COLUMNS)


def store_report_table(table: DataFrame, path: str) -> None:
    """Write valid rows partitioned by instance and invalid rows to a side
    table (``path/quarantine``)."""
    table.where(F.col("valid")).write.mode("overwrite").partitionBy("instance").parquet(f"{path}/reports")
    table.where(~F.col("valid")).write.mode("overwrite").parquet(f"{path}/quarantine")
