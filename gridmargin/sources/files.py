"""Readers for the three study inputs and the table sink.

* Flow-based domain: a folder of Parquet files whose schemas may drift
  (columns added or widened over the years).  Files are aligned by column
  name and numeric types widen.
* Spot prices: a folder of tab-separated text files, one header each.  Files
  may order or pad their header names differently; they are aligned by the
  trimmed header name, never by position.  Each row keeps its file name and
  line number, which decide "first line wins" later on.
* Interconnector study: one comma-separated file with a header.

All readers are lazy Spark scans; the driver only lists files and reads
headers or footers.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmargin.functions.columns import coerce_number

# Numeric columns of the interconnector study file.
LINK_NUMERIC_COLUMNS = ("fMax", "ram", "fRef", "DK1", "DK2", "SE4", "DE_LU", "DK1_VL")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# A table of delivered text files, one row per file.
TEXT_FILE_SCHEMA = "file_name string, content string"


def read_text_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The text files held as rows of a table; ``FileNotFoundError`` when there is none."""
    files = spark.read.schema(TEXT_FILE_SCHEMA).parquet(table_path(data_dir, name))
    if files.isEmpty():
        raise FileNotFoundError(f"No text files in {table_path(data_dir, name)}")
    return files


def _list_files(spark: SparkSession, path: str | list[str], glob: str) -> list[str]:
    """Top-level files of a folder (or the file itself) matching a glob.

    Uses the binary-file source for listing only; its content column is
    never selected, so no file body is read.
    """
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "false")
            .load(path)
            .select("path")
        )
        files = sorted(r.path for r in listing.collect())
    except AnalysisException as exc:
        raise FileNotFoundError(f"No {glob} files under {path}") from exc
    if not files:
        raise FileNotFoundError(f"No {glob} files under {path}")
    return files


def require_files(spark: SparkSession, path: str, glob: str = "*.parquet") -> None:
    """Raise ``FileNotFoundError`` unless ``path``, which may be a glob, holds a matching file."""
    try:
        found = not (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
                     .select("path").isEmpty())
    except AnalysisException as exc:
        raise FileNotFoundError(f"No {glob} files under {path}") from exc
    if not found:
        raise FileNotFoundError(f"No {glob} files under {path}")


# Timestamp columns of the flow-based domain.
DOMAIN_TIMESTAMP_COLUMNS = ("dateTimeUtc", "publicationTimeUtc")

# Columns of the flow-based domain that the jobs use, with their types.
DOMAIN_TYPES = {
    "id": "bigint", "dateTimeUtc": "timestamp", "tso": "string", "cnecName": "string", "cnecType": "string",
    "contName": "string", "direction": "string", "biddingZoneFrom": "string", "biddingZoneTo": "string",
    "fmax": "double", "imax": "double", "frm": "double", "fref": "double", "ram": "double", "aac": "double",
    "shadowPrice": "double", "nonRedundant": "boolean", "ptdf_DK1": "double", "ptdf_DK2": "double",
    "ptdf_SE4": "double", "ptdf_DE_LU": "double", "publicationTimeUtc": "timestamp",
}


def with_types(rows: DataFrame, types: Mapping[str, str] = DOMAIN_TYPES) -> DataFrame:
    """Rows whose named columns have the given types; missing ones are added as NULL, others stay."""
    present = set(rows.columns)
    return rows.withColumns({c: (F.col(f"`{c}`") if c in present else F.lit(None)).cast(t) for c, t in types.items()})

# Files that a writing task may hold open, one for each partition value; beyond that it sorts its rows.
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = "16"

NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"


def _scan_parquet_folder(spark: SparkSession, path: str | list[str], schema: T.StructType | None) -> DataFrame:
    paths = [path] if isinstance(path, str) else path
    reader = (
        spark.read.option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "false")
    )
    if schema is not None:
        return reader.schema(schema).parquet(*paths)
    try:
        return reader.option("mergeSchema", "true").parquet(*paths)
    except Exception as exc:  # analysis or merge failure raised from the JVM
        text = str(exc)
        if "UNABLE_TO_INFER_SCHEMA" in text or "PATH_NOT_FOUND" in text:
            raise FileNotFoundError(f"No Parquet files under {path}") from exc
        if "CANNOT_MERGE" not in text:
            raise
        # Incompatible types across files: read each schema group on its own
        # and let unionByName widen the types.
    groups: dict[str, list[str]] = {}
    for f in _list_files(spark, path, "*.parquet"):
        groups.setdefault(spark.read.parquet(f).schema.json(), []).append(f)
    parts = [spark.read.parquet(*files) for files in groups.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def scan_domain(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
                timestamp_columns: tuple[str, ...] = DOMAIN_TIMESTAMP_COLUMNS) -> DataFrame:
    """Read every top-level Parquet file of a folder, or the listed files, into one domain table.

    Files are aligned by column name: a column missing from a file is NULL in
    its rows, and a numeric column whose type differs between files takes the
    wider type.  With an explicit ``schema`` no footer is inspected.  A folder
    without Parquet files raises ``FileNotFoundError``.

    Spark cannot read nanosecond Parquet timestamps.  When a file has them,
    the session is switched to read them as epoch nanoseconds
    (``spark.sql.legacy.parquet.nanosAsLong``) and ``timestamp_columns``
    that arrive as numbers are turned back into timestamps, truncated to
    microseconds, Spark's precision.
    """
    try:
        df = _scan_parquet_folder(spark, path, schema)
    except Exception as exc:
        if "TIMESTAMP(NANOS" not in str(exc):
            raise
        spark.conf.set(NANOS_AS_LONG_CONF, "true")
        df = _scan_parquet_folder(spark, path, schema)
    types = dict(df.dtypes)
    # Exact integer division (floor): a double quotient would lose digits at this magnitude.
    fixes = {
        c: F.timestamp_micros(F.expr(f"(`{c}` - pmod(`{c}`, 1000)) div 1000"))
        for c in timestamp_columns if types.get(c) == "bigint"
    }
    return df.withColumns(fixes) if fixes else df


def _file_headers(spark: SparkSession, paths: str | list[str], glob: str, sep: str) -> DataFrame:
    """One row per file with its trimmed header names as an array."""
    lines = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("pos"),
            "value",
        )
        .where(F.col("block_start") == 0)
    )
    first = lines.groupBy("file_path").agg(F.min_by("value", "pos").alias("header"))
    return first.select(
        "file_path",
        F.transform(F.split("header", sep, -1), lambda h: F.trim(h)).alias("names"),
    )


def _numbered(df: DataFrame, first_line: int) -> DataFrame:
    """Attach ``source_file`` and a 1-based ``line_no`` to rows of a text scan.

    Rows of one file split are read in order and carry consecutive
    ``monotonically_increasing_id`` values, so a row's line is its position
    in its split plus the rows of the earlier splits of the same file.  Only
    the small per-split table is windowed; no file lands in one task.
    """
    scan = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = scan.groupBy("_file_path", "_block").agg(
        F.min("_pos").alias("_first_pos"), F.count("*").alias("_rows")
    )
    before = Window.partitionBy("_file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    numbered = scan.join(splits, ["_file_path", "_block"]).withColumn(
        "line_no", F.lit(first_line) + F.col("_offset") + F.col("_pos") - F.col("_first_pos")
    )
    return numbered.drop("_file_path", "_block", "_pos", "_first_pos", "_rows", "_offset")


def scan_spot_folder(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every tab-separated ``*.csv`` file of a folder (or the listed files) as raw text rows.

    Header names are trimmed and files are aligned by header name: one CSV
    scan per distinct header layout, stacked by name, so a file that orders
    its columns differently is never misread.  Every value stays text; the
    result has ``source_file`` and ``line_no`` (the header is line 1) plus
    the file's columns.  A folder without such files raises
    ``FileNotFoundError``.
    """
    headers = _file_headers(spark, path, "*.csv", "\t")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in headers.collect():  # one row per file: names only
        layouts.setdefault(tuple(row.names), []).append(row.file_path)
    if not layouts:
        raise FileNotFoundError(f"No *.csv files under {path}")
    parts = []
    for names, files in layouts.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        part = (
            spark.read.schema(schema)
            .option("header", "true")
            .option("sep", "\t")
            .option("enforceSchema", "true")
            .option("mode", "PERMISSIVE")
            .csv(files)
        )
        parts.append(_numbered(part, first_line=2))
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    front = ["source_file", "line_no"]
    return raw.select(*front, *[c for c in raw.columns if c not in front])


def scan_link_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the interconnector study file (comma-separated, with a header).

    A file without an ``id`` gets one number per row.  Values are read as text
    and converted by name: ``id`` to bigint and the
    capacity and distribution-factor columns to double (bad values NULL).
    ``Datetime_UTC`` stays text; ``load_link_domain`` parses it.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    conversions: dict[str, Column] = {}
    if "id" in raw.columns:
        conversions["id"] = F.col("id").try_cast("bigint")
    else:
        conversions["id"] = F.monotonically_increasing_id()
    for c in LINK_NUMERIC_COLUMNS:
        if c in raw.columns:
            conversions[c] = coerce_number(c)
    return raw.withColumns(conversions)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write a result table as Parquet and return it read back from storage.

    By default an existing table at ``path`` is an error, never replaced;
    pass ``mode="overwrite"`` to replace it on purpose.  ``partition_by`` is
    for columns of a few values: each task keeps a file open for every value,
    so rows are neither moved nor sorted.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        df.write.mode(mode).partitionBy(*partition_by or []).parquet(path)
    finally:
        conf.set(OPEN_FILES_CONF, before)
    columns = [c for c in df.columns if c not in (partition_by or [])] + (partition_by or [])
    return df.sparkSession.read.schema(df.select(*columns).schema).parquet(path)
