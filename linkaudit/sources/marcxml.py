"""MARCXML registry dumps.

``read_marcxml`` reads clean dumps with Spark's XML source.  ``read_dumps``
also takes dumps with damaged records: it cuts a dump at the end of every
record and parses each of them by itself, so a damaged one costs no other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from linkaudit.functions.identifiers import strip_space
from linkaudit.sources.delimited import delivered_name, file_position, with_line_numbers

# Explicit read schema: inference would turn tag "001" into the number 1.
XML_SCHEMA = StructType([
    StructField("controlfield", ArrayType(StructType([
        StructField("_tag", StringType()), StructField("_VALUE", StringType())]))),
    StructField("datafield", ArrayType(StructType([
        StructField("_tag", StringType()), StructField("_ind1", StringType()), StructField("_ind2", StringType()),
        StructField("subfield", ArrayType(StructType([
            StructField("_code", StringType()), StructField("_VALUE", StringType())])))]))),
])


def xml_files(spark: SparkSession, folder: str, max_files: int | None = None) -> list[str]:
    """The ``*.xml`` files of a folder in name order, optionally only the first
    ``max_files`` of them (counted on the sorted XML names)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(str(s.getPath().toString()) for s in fs.listStatus(root)
                   if s.isFile() and s.getPath().getName().endswith(".xml"))
    return names[:max_files] if max_files is not None else names


def _fields(controlfield: Column, datafield: Column) -> tuple[Column, Column]:
    """Parsed fields in the shape of the stored ``authority_records`` table."""
    return (
        F.transform(controlfield, lambda f: F.struct(f["_tag"].alias("tag"), f["_VALUE"].alias("value"))).alias("controlfield"),
        F.transform(datafield, lambda f: F.struct(
            f["_tag"].alias("tag"), f["_ind1"].alias("ind1"), f["_ind2"].alias("ind2"),
            F.transform(f["subfield"], lambda s: F.struct(s["_code"].alias("code"), s["_VALUE"].alias("value")))
            .alias("subfield"))).alias("datafield"))


def read_marcxml(spark: SparkSession, folder: str, max_files: int | None = None,
                 row_tag: str = "record") -> DataFrame:
    """Records of the dumps in a folder: (file_name, record_no, controlfield,
    datafield), fields shaped as in the stored ``authority_records`` table.

    Namespaces (``marc:record``) are ignored; values keep their spaces.  For
    OAI-PMH envelopes pass ``row_tag='metadata'``.
    """
    files = xml_files(spark, folder, max_files)
    if not files:
        raise FileNotFoundError(f"no .xml file in {folder}")
    raw = (spark.read.format("xml").schema(XML_SCHEMA).option("rowTag", row_tag)
           .option("ignoreNamespace", True).option("ignoreSurroundingSpaces", False).load(files))
    shaped = raw.select(
        *_fields(F.col("controlfield"), F.col("datafield")),
        delivered_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    numbered = with_line_numbers(shaped).withColumnRenamed("line_no", "record_no")
    return numbered.withColumns({
        "controlfield": F.coalesce("controlfield", F.array().cast(shaped.schema["controlfield"].dataType)),
        "datafield": F.coalesce("datafield", F.array().cast(shaped.schema["datafield"].dataType))}) \
        .select("file_name", "record_no", "controlfield", "datafield")


_XML = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_damaged"}
_PARSED = StructType([*XML_SCHEMA.fields, StructField("_damaged", StringType())])
_PREFIX = r"(?:[\w.-]++:)?+"


def read_dumps(spark: SparkSession, paths: str | Sequence[str], prefix: str = "") -> DataFrame:
    """(file_name, record_no, raw, parsed, start, seq): every record of the
    dumps, damaged ones included.

    ``raw`` is its text, ``parsed`` its fields, with a value in ``_damaged``
    where it isn't well-formed.  ``record_no`` grows down a dump, with gaps.
    ``prefix`` is the namespace prefix of the records' tags, such as ``marc:``.
    A dump is split into as many tasks as its size asks for.
    """
    pieces = spark.read.option("lineSep", f"</{prefix}record>").text(paths).select(
        delivered_name().alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        # Before each start of a record: one that lacks its end tag stays apart from the next.
        F.explode(F.split(F.concat("value", F.lit(f"</{prefix}record>")), rf"(?=<{_PREFIX}record[\s>/])")).alias("raw"))
    records = pieces.where(F.col("raw").rlike(rf"^<{_PREFIX}record")).withColumns({
        "raw": F.regexp_replace("raw", rf"(?s)(</{_PREFIX}record\s*>).*", "$1"), "seq": F.monotonically_increasing_id()})
    # Prefixes are declared outside the record, so they go before it is parsed by itself.
    plain = F.when(F.col("raw").contains(":"), F.regexp_replace("raw", r"<(/?)[\w.-]++:", "<$1")).otherwise(F.col("raw"))
    return records.select("file_name", file_position(spark, F.col("start"), F.col("seq")).alias("record_no"), "raw",
                          F.from_xml(plain, _PARSED.simpleString(), _XML).alias("parsed"), "start", "seq")


def intact_records(dumps: DataFrame) -> DataFrame:
    """(file_name, record_no, controlfield, datafield) of the well-formed records."""
    fields = _fields(F.col("parsed.controlfield"), F.col("parsed.datafield"))
    shaped = dumps.where("parsed._damaged is null").select("file_name", "record_no", *fields)
    return shaped.withColumns({c: F.coalesce(c, F.array().cast(shaped.schema[c].dataType)) for c in ("controlfield", "datafield")})


def damaged_records(dumps: DataFrame) -> DataFrame:
    """(file_name, position, id, raw) of the records that aren't well-formed.

    ``position`` counts all records of the dump from 1, ``id`` is the registry
    id in the first control field 001, if the text has one.
    """
    # Records per split of a dump: their number depends on the size of the dumps, and only damaged records are joined.
    splits = dumps.groupBy("file_name", "start").agg(F.count("*").alias("n"), F.min("seq").alias("first"))
    before = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "start", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    first = rf"""(?s)<{_PREFIX}controlfield\s[^>]*?tag\s*=\s*["']001["'][^>]*>([^<]*)<"""
    # The text is parsed by itself, which resolves its escapes.
    text = F.concat(F.lit("<controlfield>"), F.regexp_extract("raw", first, 1), F.lit("<end/></controlfield>"))
    value = F.coalesce(F.from_xml(text, "_VALUE string", _XML)["_VALUE"], F.lit(""))
    return dumps.where("parsed._damaged is not null").join(splits, ["file_name", "start"]).select(
        "file_name", (F.col("before") + F.col("seq") - F.col("first") + 1).alias("position"),
        F.when(F.col("raw").rlike(first), strip_space(F.replace(value, F.lit("(IDREF)"), F.lit("")))).alias("id"), "raw")
