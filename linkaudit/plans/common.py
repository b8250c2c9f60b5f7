"""Shared SQL fragments of the reference queries, and table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkaudit.plans.delivery import load_delivery
from linkaudit.sources.tables import read_table


def tables(spark: SparkSession, folder: str, *names: str, delivery: str | None = None) -> list[DataFrame]:
    """Stored tables of ``folder``; the files of a delivery, if one is named,
    are first loaded into them."""
    if delivery is not None:
        load_delivery(spark, delivery, folder)
    return [read_table(spark, folder, n) for n in names]


# Views used by the reference SQL of several queries (written for DuckDB).
SQL_SURE = "sure AS (SELECT *, nullif(regexp_extract(id_ec, '[0-9]{18}'), '') AS src FROM sure_links)"
SQL_NOLINK = "nol AS (SELECT *, nullif(regexp_extract(id_ec, '[0-9]{18}'), '') AS src FROM partner_nolinks)"
SQL_AUTO_LINK = ("auto_link AS (SELECT * FROM link_reports WHERE decision IS NOT DISTINCT FROM 'auto' "
                 "AND candidates IS DISTINCT FROM '0')")
SQL_AUTO_NOLINK = ("auto_nolink AS (SELECT * FROM link_reports WHERE decision IS NOT DISTINCT FROM 'auto' "
                   "AND candidates IS NOT DISTINCT FROM '0')")
SQL_NON_AUTO = "non_auto AS (SELECT * FROM link_reports WHERE decision IS DISTINCT FROM 'auto')"
SQL_INSTANCE = "nullif(regexp_extract(file_name, '[A-Za-z0-9_]+-[A-Za-z0-9_]+'), '')"


def with_views(*views: str) -> str:
    return "WITH " + ",\n".join(views) + "\n"
