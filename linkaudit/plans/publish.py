"""The direct-partner benchmark as files for people who work through it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import embedded_source_id
from linkaudit.operators import compare as C
from linkaudit.operators.decisions import decision_class
from linkaudit.plans.common import tables
from linkaudit.sources import sinks
from linkaudit.sources.stored import StoredTables

LEFTOVER_COLUMNS = ("file_name", "line_no", "id_ec", "idref", "nomcandidat", "prenomcandidat")


def _chosen(df: DataFrame, names: Sequence[str]) -> Column:
    """The chosen columns in one struct, null where a table lacks them."""
    return F.struct(F.lit(0).alias("_"), *((F.col(f"`{n}`") if n in df.columns else F.lit(None)).cast("string").alias(n) for n in names))


def _require(chosen: Sequence[str], known: Sequence[str], side: str) -> None:
    unknown = [name for name in chosen if name not in known]
    if unknown:
        raise ValueError(f"no such {side} columns: {', '.join(unknown)}; there are {', '.join(known)}")


def file_columns(matcher: Sequence[str], partner: Sequence[str]) -> dict[str, dict[str, str]]:
    """Per bucket, the columns of its file in order and where each comes from."""
    own = {name: f"matcher_row.`{name}`" for name in matcher}
    theirs = {name: f"partner_row.`{name}`" for name in partner}
    source = {"source_id": "source_id"}
    apart = source | {"matcher_target": "matcher_target", "partner_target": "partner_target"}
    parts = {
        C.AGREED: [source | {"target_id": "matcher_target"}, own, theirs],
        C.AGREED_NOLINK: [source],
        C.DIVERGENT: [apart, own, theirs],
        C.FALSE_NOLINK: [apart, own, theirs],
        C.MISSED: [source | {"target_id": "partner_target", "source_heading": "source_heading"}, theirs],
        C.LEFTOVER: [{name: f"leftover.{name}" for name in LEFTOVER_COLUMNS}],
    }
    for bucket, found in parts.items():
        names = [name for part in found for name in part]
        twice = sorted({name for name in names if names.count(name) > 1})
        if twice:
            raise ValueError(f"the file of {bucket} would have these columns twice: {', '.join(twice)}")
    return {bucket: {name: place for part in found for name, place in part.items()} for bucket, found in parts.items()}


def publish_benchmark_files(spark: SparkSession, folder: str, out: str | None = None,
                            matcher_columns: Sequence[str] = ("target_heading",),
                            partner_columns: Sequence[str] = ("nomcandidat", "prenomcandidat")) -> DataFrame:
    """Write the benchmark as one CSV output per bucket, ``out/<bucket>``, with
    the chosen columns of the matcher's reports and of the partner's links, and
    return (bucket, columns, n_rows) for each.

    A rerun replaces all earlier files.  Files without rows have a header only,
    but ``restes`` exists only when it holds rows.  An unknown column fails the
    job before anything is written.  Without ``out`` the files go to the job's
    own folder, which the application removes when it ends.
    """
    sure, nolinks, reports, pending = tables(
        spark, folder, "sure_links", "partner_nolinks", "link_reports", "pending_reports")
    _require(matcher_columns, reports.columns, "matcher")
    _require(partner_columns, sure.columns, "partner")
    columns = file_columns(matcher_columns, partner_columns)

    links, refusals = (df.select(
        embedded_source_id("id_ec").alias("source_id"), target.cast("string").alias("partner_target"),
        _chosen(df, partner_columns).alias("partner_row"), _chosen(df, LEFTOVER_COLUMNS).alias("leftover"))
        for df, target in ((sure, F.col("idref")), (nolinks, F.lit(None))))
    matcher = reports.select("source_id", decision_class().alias("matcher"), F.col("target_id").alias("matcher_target"), "source_heading",
                             _chosen(reports, matcher_columns).alias("matcher_row")).unionByName(
        pending.select("source_id", F.lit("pending").alias("matcher"), "source_heading"), allowMissingColumns=True)
    rows = C.pair(C.partner_side(links, refusals), matcher).withColumn("bucket", C.bucket_of()).where("bucket is not null")

    # The join runs once: its rows are stored by bucket and counted on the way.
    store = StoredTables(spark, "benchmark-files")
    counts = Observation()
    stored = store.save(rows.observe(counts, *(F.count_if(F.col("bucket") == b).alias(b) for b in columns)), "rows", by="bucket")
    target = f"{store.root}/files" if out is None else out
    files = []
    for bucket, places in columns.items():
        n = counts.get[bucket]
        found = stored.where(F.col("bucket") == bucket).select(*(F.expr(place).alias(name) for name, place in places.items()))
        if n or bucket != C.LEFTOVER:
            sinks.write_csv(found, f"{target}/{bucket}")
            files.append((bucket, list(places), n))
        elif sinks.path_exists(spark, f"{target}/{bucket}"):
            sinks.write_nothing(found, f"{target}/{bucket}")
    store.drop("rows")
    return spark.createDataFrame(files, "bucket string, columns array<string>, n_rows long")
