"""Delivered files as they come: every kind in one folder, under any name.

One pass over the folder finds the header of every file and whether its lines
can be read one by one, which line breaks inside quoted values prevent.  A file's layout follows from its columns, or from
being XML.  Files of one layout and header are then read together, each split
into as many tasks as its size asks for; only the others have to be read in one
piece.

Rows get ``file_name`` and ``line_no``.  ``line_no`` grows down a file and is
unique in it, but has gaps: it comes from the place of a row's split and the
row's place within it, so no other pass or join is needed to number the rows.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkaudit.sources import marcxml
from linkaudit.sources.delimited import REPORT_COLUMNS, MissingColumns, delivered_name, delivered_path, file_position


class UnknownLayout(ValueError):
    """A delivered file fits none of the known layouts."""


@dataclass(frozen=True)
class Layout:
    """The files of one kind: their columns, the first of which is the id."""
    table: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    separator: str = "\t"
    encoding: str = "UTF-8"
    names: dict[str, str] = field(default_factory=dict)
    order: str = "line_no"

    @property
    def key(self) -> str:
        return self.columns[0]


LAYOUTS = (
    Layout("link_reports", tuple(REPORT_COLUMNS.values()), ("source_id", "target_id", "candidates", "decision"), names=REPORT_COLUMNS),
    Layout("pending_reports", ("source_id", "source_heading"), ("source_id",), names=REPORT_COLUMNS),
    Layout("partner_links", ("rero_id", "idref_id", "author_heading"), ("rero_id", "idref_id"), encoding="ISO-8859-1"),
    Layout("sure_links", ("id_ec", "idref", "nomcandidat", "prenomcandidat"), ("id_ec", "idref"), ","),
    Layout("experimental_links", ("auth_id", "idref_candidat", "auth_heading", "appellation_idref"), ("auth_id", "idref_candidat"), ","),
    Layout("partner_nolinks", ("id_ec", "nomcandidat", "prenomcandidat"), ("id_ec",), ","),
    Layout("crosswalk", ("id", "id_rero", "id_rero_a", "main_form"), ("id", "id_rero"), ",", order="row_no"),
    Layout("local_records", ("id", "repo_id", "tag", "subfields_content_for_tag2"), ("id", "tag", "subfields_content_for_tag2")),
)

#: The table of registry records, which are delivered as XML.
RECORDS = "authority_records"


@dataclass(frozen=True)
class DeliveredFile:
    """``name`` is the file's own, ``path`` where Spark reads it."""
    name: str
    path: str
    table: str
    header: tuple[str, ...] = ()
    whole: bool = False
    prefix: str = ""


def _columns(layout: Layout, line: str) -> tuple[str, ...]:
    """The columns that a header names, read as in this layout."""
    found = next(csv.reader([line], delimiter=layout.separator), [])
    plain = [name.strip() for name in found]
    return tuple(layout.names.get(name, name.replace(" ", "_").lower() if name.replace(" ", "_").lower() in layout.columns else name)
                 for name in plain)


def recognise(file_name: str, line: str, layouts: Sequence[Layout] = LAYOUTS) -> tuple[Layout, tuple[str, ...]]:
    """The layout that shares most columns with a header, the smallest of
    several, and the columns."""
    line = line.removeprefix("﻿")
    read = [(layout, _columns(layout, line)) for layout in layouts]
    known = [(layout, found) for layout, found in read if layout.key in found]
    if not known:
        raise UnknownLayout(f"{file_name}: no known layout has the header {line[:200]!r}")
    layout, found = max(known, key=lambda pair: (len({*pair[0].columns} & {*pair[1]}), -len(pair[0].columns)))
    missing = [name for name in layout.required if name not in found]
    if missing:
        raise MissingColumns(f"{file_name}: {layout.table} needs the columns {missing}; found {list(found)}")
    if len({*found}) < len(found):
        raise UnknownLayout(f"{file_name}: columns stand twice in the header {line[:200]!r}")
    return layout, found


def recognise_files(spark: SparkSession, folder: str, layouts: Sequence[Layout] = LAYOUTS) -> list[DeliveredFile]:
    """All files of a delivery with their layouts.  Fails on the first file
    that fits none or lacks a required column, before anything is loaded."""
    lines = spark.read.text(folder).select("value", "_metadata.file_name", "_metadata.file_path",
                                           F.col("_metadata.file_block_start").alias("start"))
    # A value that goes on in the next line leaves a single quote open in this one.  A line of separators alone is a
    # row of nulls, which Spark keeps only in files that it reads in one piece.
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    whole = (quotes % 2 == 1) | F.col("value").rlike(r"^[\t ]+$")
    prefix = F.when(F.col("value").contains(":record>"), F.nullif(F.regexp_extract("value", r"</([\w.-]+:)record>", 1), F.lit("")))
    files = lines.groupBy("file_name", "file_path").agg(
        F.first(F.when(F.col("start") == 0, F.col("value")), ignorenulls=True).alias("header"),
        # A set in the aggregate keeps it hashed; a string alone would have every line sorted.
        F.collect_set(F.when(whole, True)).alias("whole"), F.collect_set(prefix).alias("prefixes"))
    files = files.withColumns({"name": delivered_name("file_name"), "path": delivered_path("file_path")})
    found = []
    for row in files.orderBy("name").collect():
        if row["header"].removeprefix("﻿").lstrip().startswith("<"):
            found.append(DeliveredFile(row["name"], row["path"], RECORDS, prefix=min(row["prefixes"], default="")))
        else:
            layout, header = recognise(row["name"], row["header"], layouts)
            found.append(DeliveredFile(row["name"], row["path"], layout.table, header, True in row["whole"]))
    return found


def _read_rows(spark: SparkSession, layout: Layout, files: list[DeliveredFile]) -> DataFrame:
    """Files of one layout whose headers are the same."""
    first = files[0]
    schema = StructType([StructField(name, StringType()) for name in first.header])
    rows = spark.read.schema(schema).options(
        header=True, sep=layout.separator, encoding=layout.encoding, escape='"', multiLine=first.whole, maxCharsPerColumn=-1,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv([f.path for f in files])
    position = file_position(spark, F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    missing = [F.lit(None).cast("string").alias(name) for name in layout.columns if name not in first.header]
    return rows.select(delivered_name().alias("file_name"), position.alias(layout.order), *first.header, *missing)


def read_tables(spark: SparkSession, files: list[DeliveredFile], layouts: Sequence[Layout] = LAYOUTS) -> dict[str, DataFrame]:
    """The tables of all files but registry dumps, by name.

    Every column is text.  Columns that a layout doesn't know are kept; those
    that a file lacks are null.  An empty field is null, a quoted empty one an
    empty text.
    """
    tables = {}
    for layout in layouts:
        alike: dict[tuple, list[DeliveredFile]] = {}
        for f in files:
            if f.table == layout.table:
                alike.setdefault((f.header, f.whole), []).append(f)
        if alike:
            tables[layout.table] = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                                          (_read_rows(spark, layout, own) for own in alike.values()))
    return tables


def read_records(spark: SparkSession, files: list[DeliveredFile]) -> DataFrame | None:
    """All records of the registry dumps, damaged ones included, as
    ``marcxml.read_dumps`` gives them; None without a dump."""
    alike: dict[str, list[str]] = {}
    for f in files:
        if f.table == RECORDS:
            alike.setdefault(f.prefix, []).append(f.path)
    parts = [marcxml.read_dumps(spark, paths, prefix) for prefix, paths in alike.items()]
    return reduce(DataFrame.unionAll, parts) if parts else None
