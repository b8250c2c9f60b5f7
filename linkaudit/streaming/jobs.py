"""Streaming jobs over report files as they arrive.

Each job reads the report tables as file streams (new files are picked up as
they land, late ones included), keeps its progress and state in a
checkpoint folder under ``spark.checkpoint.dir``, and writes its result to a
table.  A restarted job resumes from the checkpoint: files already counted
are not read again, and a replayed micro-batch rewrites exactly what it
wrote before, so nothing is lost or counted twice.

Called with an input folder, a job processes what is available and stops
(``availableNow``), then returns the stored result as a batch DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import instance_of
from linkaudit.functions.rates import percent_one_decimal
from linkaudit.operators import current as CU
from linkaudit.operators import records as RC
from linkaudit.operators import rules as RU
from linkaudit.operators.decisions import auto_links, in_scope
from linkaudit.operators.joins import hot_keys
from linkaudit.operators.links import sure_link_set
from linkaudit.operators.progress import _progress_columns
from linkaudit.session import checkpoint_dir
from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table


def _state_folder(spark: SparkSession, job: str, *keys: str) -> str:
    digest = hashlib.sha1("|".join(keys).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/linkaudit/{job}/{digest}"


def _stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A table read as a file stream, up to ``files_per_batch`` files at once.

    The table is either a folder of arriving Parquet files
    (``<folder>/<name>.parquet/``) or a single file of that name, which is
    then watched inside its folder.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_progress_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-instance decision and pending counts kept current as report files
    arrive; the stored table is rewritten with the full counts each batch."""
    state = _state_folder(spark, "progress", folder, out or "")
    out = out or f"{state}/result"
    reports = _stream(spark, folder, "link_reports").select(
        F.lit("report").alias("kind"), "file_name", "candidates", "decision")
    pending = _stream(spark, folder, "pending_reports").select(
        F.lit("pending").alias("kind"), "file_name", F.lit(None).cast("string").alias("candidates"),
        F.lit(None).cast("string").alias("decision"))
    counts = reports.unionByName(pending).groupBy(instance_of("file_name").alias("instance")) \
        .agg(*_progress_columns())
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite(out)), f"{state}/checkpoint")
    return spark.read.parquet(out)


def stream_agreement_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-instance agreement with the direct partner's sure links (a fixed
    table) kept current as report files arrive."""
    state = _state_folder(spark, "agreement", folder, out or "")
    out = out or f"{state}/result"
    sure = sure_link_set(read_table(spark, folder, "sure_links")).select(
        F.col("source_id").alias("partner_source"), "partner_target")
    auto = auto_links(_stream(spark, folder, "link_reports")).select("file_name", "source_id", "target_id")
    pairs = auto.join(sure, auto["source_id"] == sure["partner_source"], "inner")
    same = F.coalesce(F.col("target_id") == F.col("partner_target"), F.lit(False))
    counts = pairs.groupBy(instance_of("file_name").alias("instance")).agg(
        F.count(F.lit(1)).alias("overlap"), F.sum(F.when(same, 1).otherwise(0)).cast("bigint").alias("agreed"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("pct", percent_one_decimal("agreed", "overlap")).write.mode("overwrite").parquet(out)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), f"{state}/checkpoint")
    return spark.read.parquet(out)


def stream_current_decisions(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Current decision per (instance, source), upserted into a stored table
    as snapshot files arrive in any order.  The store can be shared with
    batch merges; a replayed micro-batch is merged again and changes nothing."""
    state = _state_folder(spark, "current", folder, store or "")
    store = store or f"{state}/table"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        CU.upsert_current(spark, store, batch)

    _run(_stream(spark, folder, "link_reports").writeStream.foreachBatch(upsert), f"{state}/checkpoint")
    current = CU.read_current(spark, store)
    if current is None:
        current = CU.current_decisions(read_table(spark, folder, "link_reports").limit(0))
    return current.select(*CU.COLUMNS)


def stream_validate_links(spark: SparkSession, folder: str, out: str | None = None,
                          settings: RU.RuleSettings = RU.RuleSettings()) -> DataFrame:
    """Automatic links validated as report files arrive, against fixed
    registry records, local records and registry answers.

    Each micro-batch runs the batch validation plan (with hot targets split
    over tasks, see ``operators.joins``) and is written under its own batch
    id, replacing what a replayed batch wrote before, so output is exactly
    once.
    """
    from linkaudit.plans.validation import _responses
    state = _state_folder(spark, "validate", folder, out or "")
    out = out or f"{state}/result"
    records = read_table(spark, folder, "authority_records")
    local = read_table(spark, folder, "local_records")
    # Stored once, so that no micro-batch extracts the records again.
    extracts = StoredTables(spark, "validate-extracts")
    registry = extracts.save(RC.dedup_registry(RC.registry_extract(records)), "registry")
    local_recs = extracts.save(RC.local_extract(RC.collapse_local_records(local)), "local")
    answers = _responses(read_table(spark, folder, "registry_responses"))
    columns = ["file_name", "line_no", "source_id", "target_id", "verdict", "distance", "score", "findings"]

    def validate_batch(batch: DataFrame, batch_id: int) -> None:
        hot_targets = hot_keys(batch, "target_id")
        attached = RC.attach_records(batch, registry, local_recs, hot_targets)
        attached = RC.left_lookup(attached, answers, "target_id", "r_target", hot_targets, RC.LINK_SPREAD)
        checked = RU.apply_rules(attached, settings).select(*columns)
        checked.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    links = _stream(spark, folder, "link_reports").where(in_scope())
    _run(links.writeStream.foreachBatch(validate_batch), f"{state}/checkpoint")
    extracts.drop("registry", "local")
    return spark.read.parquet(out).select(*columns)
