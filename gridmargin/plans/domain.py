"""Domain data management: loading, validation, de-duplication and versions.

The flow-based domain is republished: a repeated delivery repeats a record
id, and a correction publishes the same constraint key again under a new id
with a later publication time.  These jobs keep the domain table clean before
any compliance figure is computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmargin.functions.columns import nan_to_null, strip_space, trim_zone, zone_list
from gridmargin.operators.methods import worst_constraint_scores
from gridmargin.operators.repeats import reduce_shared, split_shared
from gridmargin.operators.reports import compliance_rate, day_of
from gridmargin.operators.scope import DEFAULT_ZONES, study_scope
from gridmargin.plans.compliance import DAILY_COMPLIANCE_SQL, load_domain
from gridmargin.session import fresh_table_path, use_utc
from gridmargin.sources.files import DOMAIN_TYPES, read_table, scan_domain, table_path, write_table
from gridmargin.sources.sinks import FILE_ROWS, add_batch, read_batches, read_or_empty

NATURAL_KEY = ("dateTimeUtc", "tso", "cnecName", "contName", "direction")

DEDUPED_COLUMNS = ("id", "dateTimeUtc", "tso", "cnecName", "contName", "direction",
                   "biddingZoneFrom", "ram", "aac", "fmax", "shadowPrice", "publicationTimeUtc")

LATEST_COLUMNS = ("dateTimeUtc", "tso", "cnecName", "contName", "direction", "id",
                  "biddingZoneFrom", "fmax", "ram", "aac", "shadowPrice", "publicationTimeUtc")

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_TRIM = r"NULLIF(regexp_replace({c}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g'), '')"

VALIDATE_FLOW_DOMAIN_SQL = f"""
SELECT id, dateTimeUtc, cnecName, reason IS NULL AS valid, reason FROM (
  SELECT id, dateTimeUtc, cnecName,
    CASE WHEN dateTimeUtc IS NULL THEN 'missing_mtu'
         WHEN {_TRIM.format(c='biddingZoneFrom')} IS NULL THEN 'missing_zone'
         WHEN cnecName IS NULL THEN 'missing_name'
         WHEN fmax IS NULL OR isnan(fmax) THEN 'missing_fmax'
         WHEN fmax = 0 THEN 'zero_fmax'
         WHEN ram IS NULL OR isnan(ram) THEN 'missing_ram'
         WHEN aac IS NULL OR isnan(aac) THEN 'missing_aac' END AS reason
  FROM flow_domain
) v
"""

DEDUPE_FLOW_DOMAIN_SQL = f"""
SELECT {', '.join(DEDUPED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM flow_domain
) d WHERE rn = 1
"""

DOMAIN_KEY_CONFLICTS_SQL = """
SELECT dateTimeUtc, tso, cnecName, contName, direction, count(DISTINCT id) AS versions,
  count(DISTINCT ram) AS ram_values, min(publicationTimeUtc) AS first_publication,
  max(publicationTimeUtc) AS last_publication
FROM flow_domain WHERE dateTimeUtc IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT id) >= 2
"""

UPSERT_FLOW_DOMAIN_LATEST_SQL = f"""
SELECT {', '.join(LATEST_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY dateTimeUtc, tso, cnecName, contName, direction
                               ORDER BY publicationTimeUtc DESC, id DESC) AS rn
  FROM flow_domain WHERE dateTimeUtc IS NOT NULL
) d WHERE rn = 1
"""

LATEST_DOMAIN_STREAM_SQL = f"""
SELECT dateTimeUtc, tso, cnecName, contName, direction, id, ram, aac, shadowPrice, publicationTimeUtc
FROM ({UPSERT_FLOW_DOMAIN_LATEST_SQL}) u
"""

LOAD_FLOW_DOMAIN_SQL = "SELECT * FROM flow_domain"

FLOW_DOMAIN_DRIFT_INGEST_SQL = f"""
SELECT {', '.join(f'"{c}"' for c in DOMAIN_TYPES)}, iva, justification FROM (
  SELECT * FROM flow_domain_early UNION ALL BY NAME SELECT * FROM flow_domain
  UNION ALL BY NAME SELECT * FROM flow_domain_late
) d
"""

LATE_PUBLICATION_REPORT_SQL = """
SELECT CAST(dateTimeUtc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE publicationTimeUtc > dateTimeUtc) AS late_rows,
  max(epoch_us(publicationTimeUtc) - epoch_us(dateTimeUtc)) FILTER (WHERE publicationTimeUtc > dateTimeUtc)
    / 3600000000.0 AS max_delay_hours
FROM flow_domain WHERE dateTimeUtc IS NOT NULL GROUP BY ALL
"""

_CLEAN = r"regexp_replace({c}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g')"

ZONE_CODE_ANOMALIES_SQL = f"""
SELECT source, raw_value, clean_value, count(*) AS rows FROM (
  SELECT 'flow_domain' AS source, biddingZoneFrom AS raw_value,
         {_CLEAN.format(c='biddingZoneFrom')} AS clean_value FROM flow_domain
  UNION ALL
  SELECT 'day_ahead_price_raw', MapCode, {_CLEAN.format(c='MapCode')} FROM day_ahead_price_raw
) v
WHERE raw_value IS NULL OR clean_value = '' OR raw_value <> clean_value OR clean_value <> upper(clean_value)
GROUP BY ALL
"""

INGEST_SUMMARY_SQL = """
SELECT 'flow_domain' AS table_name, 1::BIGINT AS files, count(*) AS rows,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'flow_domain') AS columns
FROM flow_domain
UNION ALL
SELECT 'day_ahead_price_raw', count(DISTINCT source_file), count(*),
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'day_ahead_price_raw')
FROM day_ahead_price_raw
UNION ALL
SELECT 'link_domain_raw', 1::BIGINT, count(*),
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'link_domain_raw')
FROM link_domain_raw
"""

DAILY_COMPLIANCE_PARTITIONS_SQL = DAILY_COMPLIANCE_SQL

# ---------------------------------------------------------------------------
# Operators.
# ---------------------------------------------------------------------------


def validation_reason(zone_col: str = "biddingZoneFrom") -> Column:
    """First failing rule of a domain row, NULL when every rule passes."""
    fmax, ram, aac = nan_to_null("fmax"), nan_to_null("ram"), nan_to_null("aac")
    return (
        F.when(F.col("dateTimeUtc").isNull(), F.lit("missing_mtu"))
        .when(trim_zone(zone_col).isNull(), F.lit("missing_zone"))
        .when(F.col("cnecName").isNull(), F.lit("missing_name"))
        .when(fmax.isNull(), F.lit("missing_fmax"))
        .when(fmax == 0, F.lit("zero_fmax"))
        .when(ram.isNull(), F.lit("missing_ram"))
        .when(aac.isNull(), F.lit("missing_aac"))
    )


def dedupe_records(domain: DataFrame) -> DataFrame:
    """One row per record id; rows sharing an id are exact copies of one delivery."""
    return reduce_shared(domain, ["id"], lambda rows: rows.dropDuplicates(["id"]))


def latest_versions(rows: DataFrame, key: Sequence[str] = NATURAL_KEY) -> DataFrame:
    """The latest publication of each natural key; a tie goes to the larger id.

    ``max(struct(publication, id, ...))`` is associative and idempotent, so
    it can be applied to any split of the input, in any order, any number of
    times, with the same result.  Only rows whose key repeats are moved.
    """
    version = ["publicationTimeUtc", "id", *(c for c in rows.columns if c not in (*key, "publicationTimeUtc", "id"))]

    def latest(several: DataFrame) -> DataFrame:
        return several.groupBy(*key).agg(F.max(F.struct(*version)).alias("_v")).select(*key, "_v.*")

    return reduce_shared(rows.where(F.col("dateTimeUtc").isNotNull()).select(*key, *version), key, latest)


def merge_latest(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Add a batch to the current-version table at ``path`` and return the table.

    Re-applying a batch, or applying batches in any order, gives the same
    table: keeping the latest version is idempotent and order-free.
    """
    incoming = latest_versions(batch)
    add_batch(incoming.coalesce(1 + batch.count() // FILE_ROWS), path)
    return latest_versions(read_batches(spark, path, incoming.schema))


def zone_code_anomalies(domain: DataFrame, spot_raw: DataFrame) -> DataFrame:
    """Raw zone spellings that differ from their trimmed, upper-case clean form."""
    def values(df: DataFrame, source: str, column: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col(column).alias("raw_value"))

    both = values(domain, "flow_domain", "biddingZoneFrom").unionByName(
        values(spot_raw, "day_ahead_price_raw", "MapCode")
    )
    counted = both.groupBy("source", "raw_value").agg(F.count("*").alias("rows"))
    counted = counted.withColumn("clean_value", strip_space("raw_value"))
    return counted.where(
        F.col("raw_value").isNull() | (F.col("clean_value") == "")
        | (F.col("raw_value") != F.col("clean_value"))
        | (F.col("clean_value") != F.upper("clean_value"))
    ).select("source", "raw_value", "clean_value", "rows")


def late_publications(domain: DataFrame) -> DataFrame:
    """Per UTC delivery day: rows, rows published after their MTU began and the largest delay."""
    late = F.col("publicationTimeUtc") > F.col("dateTimeUtc")
    delay_hours = (F.unix_micros("publicationTimeUtc") - F.unix_micros("dateTimeUtc")) / F.lit(3.6e9)
    return domain.where(F.col("dateTimeUtc").isNotNull()).groupBy(day_of().alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, delay_hours)).alias("max_delay_hours"),
    )


def refresh_daily_compliance(spark: SparkSession, domain: DataFrame, path: str,
                             first_day: str | None = None, last_day: str | None = None,
                             zones=DEFAULT_ZONES) -> DataFrame:
    """Recompute daily ACER compliance for a UTC date range and overwrite only those days.

    The range filter sits on the MTU column, so it reaches the Parquet scan.
    Every zone and day of the range is written, a day without scores as a
    row with zero MTUs, so a correction that removes all scores of a day
    still replaces that day's partition; readers skip the zero rows.  Days
    outside the range keep their partitions, and a rerun writes the same
    partitions again, so a stopped refresh is simply run again.
    """
    rows = study_scope(domain)
    if first_day is not None:
        rows = rows.where(F.col("dateTimeUtc") >= F.to_timestamp(F.lit(first_day)))
    if last_day is not None:
        rows = rows.where(F.col("dateTimeUtc") < F.to_timestamp(F.lit(last_day)) + F.expr("INTERVAL 1 DAY"))
    scores = worst_constraint_scores(rows, zones=zones)
    daily = compliance_rate(scores, by={"day": day_of()})
    if first_day is not None and last_day is not None:
        days = spark.range(1).select(F.explode(F.sequence(
            F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day"))
    else:
        # Days whose rows were all withdrawn are in the table only.
        old = read_or_empty(spark, path, T.StructType().add("total_mtus", "long").add("day", "date")).select("day")
        if first_day is not None:
            old = old.where(F.col("day") >= F.to_date(F.lit(first_day)))
        if last_day is not None:
            old = old.where(F.col("day") <= F.to_date(F.lit(last_day)))
        days = rows.where(F.col("dateTimeUtc").isNotNull()).select(day_of().alias("day")).union(old).distinct()
    grid = days.select("day", F.explode(F.array(*[F.lit(z) for z in zone_list(zones)])).alias("biddingZoneFrom"))
    table = grid.join(daily, ["biddingZoneFrom", "day"], "left").select(
        "biddingZoneFrom",
        F.coalesce("total_mtus", F.lit(0)).alias("total_mtus"),
        F.coalesce("compliant_mtus", F.lit(0)).alias("compliant_mtus"),
        F.coalesce("pct", F.lit(0.0)).alias("pct"),
        "day",
    )
    (table.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return read_daily(spark, path)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """The daily compliance table, without the zero rows of days that have no scores."""
    return spark.read.parquet(path).where(F.col("total_mtus") > 0).select(
        "biddingZoneFrom", F.col("day").cast("date").alias("day"), "total_mtus", "compliant_mtus", "pct"
    )


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------


def load_flow_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every Parquet file of the domain folder, aligned by name, and write the domain table."""
    return write_table(load_domain(spark, data_dir), fresh_table_path(spark, "flow_domain"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and columns of each loaded input."""
    use_utc(spark)
    parts = []
    for name in ("flow_domain", "day_ahead_price_raw", "link_domain_raw"):
        df = (scan_domain(spark, table_path(data_dir, name)) if name == "flow_domain"
              else read_table(spark, data_dir, name))
        if name == "day_ahead_price_raw":
            files = F.count_distinct("source_file")
        else:
            files = F.lit(len(df.inputFiles())).cast("bigint")
        parts.append(df.agg(
            F.lit(name).alias("table_name"), files.alias("files"), F.count("*").alias("rows"),
            F.lit(len(df.columns)).cast("bigint").alias("columns"),
        ))
    return reduce(DataFrame.unionByName, parts)


def validate_flow_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every domain row and split it into the clean table or the quarantine table.

    One pass: the checked rows are written once, partitioned by ``status``,
    so ``<table>/status=clean`` is the clean domain table and
    ``<table>/status=quarantine`` the quarantine table (with the reason).
    The result is read back from what was written.
    """
    checked = load_domain(spark, data_dir).withColumn("reason", validation_reason())
    checked = checked.withColumns({
        "valid": F.col("reason").isNull(),
        "status": F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")),
    })
    path = fresh_table_path(spark, "domain_validated")
    written = write_table(checked, path, partition_by=["status"])
    return written.select("id", "dateTimeUtc", "cnecName", "valid", "reason")


def dedupe_flow_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated deliveries (same record id) and write the de-duplicated domain."""
    deduped = dedupe_records(load_domain(spark, data_dir))
    written = write_table(deduped, fresh_table_path(spark, "flow_domain_dedup"))
    return written.select(*DEDUPED_COLUMNS)


def domain_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint keys published under several ids, with the number of distinct margins."""
    rows = load_domain(spark, data_dir).where(F.col("dateTimeUtc").isNotNull()).select(
        *NATURAL_KEY, "id", "ram", "publicationTimeUtc")
    _, several = split_shared(rows, NATURAL_KEY, F.min("id") < F.max("id"))
    grouped = several.groupBy(*NATURAL_KEY).agg(
        F.count_distinct("id").alias("versions"),
        F.count_distinct("ram").alias("ram_values"),
        F.min("publicationTimeUtc").alias("first_publication"),
        F.max("publicationTimeUtc").alias("last_publication"),
    )
    return grouped.where(F.col("versions") >= 2)


def upsert_flow_domain_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the domain into a current-version table holding the latest publication per key."""
    domain = load_domain(spark, data_dir).select(*LATEST_COLUMNS)
    table = merge_latest(spark, domain, fresh_table_path(spark, "flow_domain_latest"))
    return table.select(*LATEST_COLUMNS)


def late_publication_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows published after their MTU began, per delivery day."""
    return late_publications(load_domain(spark, data_dir))


def zone_code_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone spellings in the domain and price inputs that differ from their clean form."""
    use_utc(spark)
    return zone_code_anomalies(load_domain(spark, data_dir),
                               read_table(spark, data_dir, "day_ahead_price_raw"))


def daily_compliance_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ACER compliance per zone, written as a day-partitioned table (full refresh)."""
    path = fresh_table_path(spark, "daily_compliance")
    return refresh_daily_compliance(spark, load_domain(spark, data_dir), path)
