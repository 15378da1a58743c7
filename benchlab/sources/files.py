"""File sources in the formats the experiment scripts exchange: headerless
CSV captures, the text sidecar and text run reports.

Text files are read whole (one row per file) and split into numbered lines
with ``posexplode``, because the rows of a line-based text scan carry no
order; each file must fit in one task, which holds for sidecars and
reports. Many files are read in parallel.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlab.sources.sidecar import Roles, check_names, collect_roles, sidecar_roles
from benchlab.sources.tables import FEATURE_TYPES


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
             trim: bool = False, null_value: str | None = None, strict: bool = False) -> DataFrame:
    """Read headerless CSV into positional columns ``_c0 ... _c<n-1>``.

    With ``schema`` no inference pass runs; otherwise types are inferred once.
    ``trim`` strips white space around fields (a ', '-separated file keeps
    leading spaces otherwise) and ``null_value`` names the text read as null.
    ``strict`` reads quoted fields as written, with doubled quotes and line
    breaks inside, and fails on a record that doesn't fit the schema. With a
    schema, only files that have line breaks inside fields are read whole, by one task
    each; a first pass over the text finds them. All others are split among tasks.
    """
    reader = spark.read.option("header", "false").option("sep", sep)
    reader = reader.option("ignoreLeadingWhiteSpace", trim).option("ignoreTrailingWhiteSpace", trim)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    if not strict:
        return reader.csv(path)
    reader = reader.option("lineSep", "\n").option("escape", '"').option("mode", "FAILFAST").option("columnPruning", False)
    if schema is None:
        return reader.option("multiLine", True).csv(path)
    files, whole = [unquote(f) for f in spark.read.text(path).inputFiles()], files_with_inner_breaks(spark, path)
    split = [f for f in files if f not in whole]
    parts = [reader.option("multiLine", inner).csv(paths) for inner, paths in ((False, split), (True, sorted(whole))) if paths]
    return reduce(DataFrame.union, parts) if parts else reader.csv(path)


def files_with_inner_breaks(spark: SparkSession, path: str) -> set[str]:
    """CSV files that may have a line break inside a quoted field.

    Such a field leaves an odd number of quotes on the line where it begins; all
    other lines of a well-formed file have an even number. Only file names reach
    the Spark driver.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path)
    found = lines.where(quotes % 2 == 1).select(F.input_file_name().alias("file")).distinct().collect()
    return {unquote(r["file"]) for r in found}


def designate_label(df: DataFrame, column: str | None = None, label: str = "label") -> DataFrame:
    """Name one column (by default the last) ``label``; the others stay features in order."""
    column = column or df.columns[-1]
    return df.withColumnRenamed(column, label)


def name_columns(df: DataFrame, roles: Roles) -> DataFrame:
    """Give positional columns the sidecar's feature names, then ``label``."""
    names = list(roles.features) + [roles.label]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns but the sidecar names {len(names)}")
    return df.toDF(*names)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, line_no, line) for every line of every file matched by ``path``.

    Line numbers start at 1; a final line break does not make an extra line.
    """
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("path"), "value")
    body = F.regexp_replace("value", r"\n\z", "")
    return (files.select("path", F.posexplode(F.split(body, "\n")).alias("pos", "line"))
            .select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def sidecar_lines(spark: SparkSession, path: str) -> DataFrame:
    """A sidecar file as (line_no, line) rows, the input of ``sidecar_roles``."""
    return text_lines(spark, path).select("line_no", "line")


def run_log_scan(spark: SparkSession, path: str) -> DataFrame:
    """Run reports as (log_id, path, line_no, line) rows; log_id is a hash of the path."""
    lines = text_lines(spark, path)
    return lines.select(F.xxhash64("path").alias("log_id"), "path", "line_no", "line")


def typed_capture(spark: SparkSession, csv_path: str, roles: Roles) -> DataFrame:
    """A headerless CSV capture with the sidecar's names and the features' declared types.

    Empty fields are null and other text comes back as written. Reading fails on
    a record that doesn't have one field per feature and the label.
    """
    types = dict(FEATURE_TYPES)
    schema = T.StructType([T.StructField(c, types[c]) for c in roles.features] + [T.StructField(roles.label, T.StringType())])
    return csv_scan(spark, csv_path, schema, null_value="", strict=True)


def capture_from_csv(spark: SparkSession, csv_path: str, sidecar_path: str, sep: str = ",", trim: bool = False,
                     null_value: str | None = None, schema: T.StructType | None = None) -> tuple[DataFrame, Roles]:
    """A headerless CSV capture and its sidecar file, shaped like the keyed
    ``connections`` table so the modelling jobs can run on it.

    The last CSV column is the label; the others take the sidecar's names (the
    counts must agree). Rows have no key of their own, so ``conn_id`` is
    Spark's increasing row id: like a seeded random split, it is repeatable
    for the same input files and split settings, and the modelling jobs
    materialise it once. ``received_at`` is null (one delivery per row).
    """
    roles = collect_roles(sidecar_roles(sidecar_lines(spark, sidecar_path)))
    raw = csv_scan(spark, csv_path, schema=schema, sep=sep, trim=trim, null_value=null_value)
    named = name_columns(designate_label(raw), roles)
    check_names(roles, named)
    keyed = named.select(F.monotonically_increasing_id().alias("conn_id"),
                         F.lit(None).cast("timestamp").alias("received_at"), "*")
    return keyed, roles
