"""Access to the stored input tables of an audit, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "link_reports", "pending_reports", "review_decisions", "crosswalk", "crosswalk_update", "partner_links",
    "sure_links", "experimental_links", "partner_nolinks", "authority_records",
    "local_records", "registry_responses",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan the stored table ``name`` under ``folder``."""
    return spark.read.parquet(table_path(folder, name))
