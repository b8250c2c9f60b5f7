"""Manual decisions translated into the crosswalk partner's identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import partner_key
from linkaudit.operators.decisions import manual_decisions
from linkaudit.sources.sinks import path_exists, write_csv

EXPORT_HEADER = ("id rero", "id idref", "type")


def export_manual_links(reports: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(report, id_rero, id_idref, type) for every manual decision whose
    source is in the crosswalk; repeats on either side multiply."""
    manual = manual_decisions(reports).select("file_name", "source_id", "target_id")
    walk = crosswalk.select("id", partner_key("id_rero", "id_rero_a").alias("id_rero"))
    joined = manual.join(walk, manual["source_id"] == walk["id"], "inner")
    return joined.select(F.col("file_name").alias("report"), "id_rero",
                         F.col("target_id").alias("id_idref"), F.lit("").alias("type"))


def write_partner_export(export: DataFrame, path: str, combined: bool = False) -> None:
    """Tab-separated export with header 'id rero', 'id idref', 'type'.

    Separate mode writes one file per report (``report=<name>``).  Combined
    mode writes one file with all rows, which one task has to write, though it
    never holds them.  Nothing is written for an empty result, but a rerun
    always replaces what an earlier one wrote.
    """
    named = export.select("report", *[F.col(c).alias(h) for c, h in
                                      zip(["id_rero", "id_idref", "type"], EXPORT_HEADER)])
    if combined:
        if path_exists(named.sparkSession, path) or not named.isEmpty():
            write_csv(named.drop("report").repartition(1), path, sep="\t")
    else:
        write_csv(named.repartition("report"), path, sep="\t", partition_by="report")
