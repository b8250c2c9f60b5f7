"""Readers for delivered delimited files: matcher reports, partner files,
crosswalks and local record files.

Every column is read as text so identifiers keep their leading zeros.  Files
are read one header layout at a time and stacked by column name, because
Spark matches the columns of several CSV files by position.  Each row gets
the name of its file and its line number in that file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Delivered report headers and the names used throughout the library.
REPORT_COLUMNS = {
    "id source": "source_id",
    "id cible": "target_id",
    "nombre de candidats": "candidates",
    "décision d'alignement": "decision",
    "réservoir cible": "target_repo",
    "forme principale source": "source_heading",
    "forme principale cible": "target_heading",
    "arbitre": "reviewer",
}
REQUIRED_REPORT = ("source_id", "target_id", "candidates", "decision")
REQUIRED_PENDING = ("source_id",)

# Values that the delivering tools write for a missing value.
NULL_TOKENS = ("", "NaN", "nan", "NA", "N/A", "NULL", "null", "None", "#N/A")


class MissingColumns(ValueError):
    """A delivered file lacks columns that the job needs."""


def _headers(spark: SparkSession, paths: Sequence[str], sep: str, encoding: str) -> dict[str, tuple[str, ...]]:
    """The column names of every file, by the path that a reader takes; one
    job reads them all."""
    line = F.decode(F.col("value").cast("binary"), encoding)
    found = spark.read.text([*paths]).select(
        line.alias("line"), F.col("_metadata.file_path").alias("source"), F.col("_metadata.file_block_start").alias("start"))
    found = found.groupBy("source").agg(F.first(F.when(F.col("start") == 0, F.col("line")), ignorenulls=True).alias("header"),
                                      # A set in the aggregate keeps it hashed; a string alone would have every line sorted.
                                      F.collect_set(F.lit(0))).withColumn("path", delivered_path("source"))
    return {row["path"]: tuple(c.strip().strip('"') for c in row["header"].lstrip("\ufeff").split(sep)) for row in found.orderBy("path").collect()}


def read_delimited(spark: SparkSession, paths: Sequence[str], sep: str = "\t", encoding: str = "UTF-8",
                   rename: dict[str, str] | None = None, underscores: bool = False,
                   null_tokens: Iterable[str] = NULL_TOKENS, multiline: bool = False) -> DataFrame:
    """Read delimited files with a header row as an all-text table.

    Files sharing a header layout are read together; layouts are stacked by
    name, missing columns becoming null.  ``rename`` maps header names to
    library names (after optional space-to-underscore folding, as some
    partner files have spaces in names).  ``file_name`` and ``line_no`` (1
    for the first data line) are added.  Null tokens become real nulls.
    """
    by_layout: dict[tuple[str, ...], list[str]] = {}
    for path, header in _headers(spark, paths, sep, encoding).items():
        by_layout.setdefault(header, []).append(path)
    parts = []
    for header, files in by_layout.items():
        schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(header))])
        df = (spark.read.schema(schema).option("header", True).option("sep", sep)
              .option("encoding", encoding).option("escape", '"').option("multiLine", multiline)
              .option("enforceSchema", True).csv(files))
        names = []
        for h in header:
            name = h.replace(" ", "_") if underscores else h
            names.append((rename or {}).get(h, (rename or {}).get(name, name)))
        df = df.toDF(*names)
        df = df.withColumns({
            "file_name": delivered_name(),
            "_block": F.col("_metadata.file_block_start"),
            "_seq": F.monotonically_increasing_id()})
        parts.append(df)
    if not parts:
        raise MissingColumns(f"no readable header in {list(paths)}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    tokens = list(null_tokens)
    text_cols = [c for c in out.columns if c not in ("file_name", "_block", "_seq")]
    out = out.withColumns({c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in text_cols})
    return with_line_numbers(out)


def _decoded(column: str) -> Column:
    # Most names have nothing to decode, and this is done for every row.
    return F.when(F.col(column).contains("%"), F.url_decode(F.replace(F.col(column), F.lit("+"), F.lit("%2B")))).otherwise(F.col(column))


def delivered_name(column: str = "_metadata.file_name") -> Column:
    """The name of the file that a row was read from; Spark gives it encoded."""
    return _decoded(column)


def delivered_path(column: str = "_metadata.file_path") -> Column:
    """The path of that file as a reader takes it: characters that would make
    it a pattern are escaped."""
    return F.regexp_replace(_decoded(column), r"([\[\]{}*?\\])", r"\\$1")


def file_position(spark: SparkSession, start: Column, row: Column) -> Column:
    """A number that grows down a file, from the start of a row's split and
    the row's ``monotonically_increasing_id``: no two splits of a file start
    closer to each other than the least size of a split."""
    size = lambda name: spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
    least = max(1, min(size("spark.sql.files.maxPartitionBytes"), size("spark.sql.files.openCostInBytes")))
    within = row.bitwiseAND(F.lit((1 << 33) - 1))
    return F.shiftleft(F.floor(start / least).cast("long"), 33).bitwiseOR(within)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no``, the row's position in its file, without sorting a
    whole file in one task.

    Rows of one file split are read in order by one task, so their
    ``monotonically_increasing_id`` values are increasing.  A small
    aggregate gives, per (file, split), the row count and the first id; a
    running sum over the splits of each file (one row per split) gives each
    split's offset, which is joined back.  ``file_position`` needs no join,
    where numbers with gaps will do.
    """
    splits = df.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = df.join(splits.select("file_name", "_block", "_offset", "_first"), ["file_name", "_block"])
    line = F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1
    return out.withColumn("line_no", line.cast("bigint")).drop("_block", "_seq", "_offset", "_first")


def require(df: DataFrame, columns: Iterable[str], what: str) -> DataFrame:
    """Fail before any work when required columns are missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumns(f"{what}: missing required columns {missing}; found {df.columns}")
    return df


def read_reports(spark: SparkSession, paths: Sequence[str], pending: bool = False) -> DataFrame:
    """Established (or pending) matcher reports: UTF-8, tab-separated with a
    header whatever the extension, every column text."""
    df = read_delimited(spark, paths, sep="\t", rename=REPORT_COLUMNS)
    return require(df, REQUIRED_PENDING if pending else REQUIRED_REPORT,
                   "pending report" if pending else "report")


def read_partner_files(spark: SparkSession, paths: Sequence[str], sep: str = "\t",
                       encoding: str = "ISO-8859-1") -> DataFrame:
    """Partner files in Latin-1 with spaces in column names turned into
    underscores; column names are lower-cased."""
    df = read_delimited(spark, paths, sep=sep, encoding=encoding, underscores=True)
    return df.toDF(*[c.lower() for c in df.columns])
