"""Spot price jobs and the price-convergence compliance method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.operators.methods import worst_constraint_scores
from gridmargin.operators.prices import (
    DEFAULT_BORDERS,
    DEFAULT_CONVERGENCE_RULES,
    check_spot_lines,
    converged_mtus,
    exclude_converged,
    parse_spot_prices,
    price_convergence_share,
    price_coupling_clusters,
    spot_file_prices,
    spot_price_conflicts,
    spot_price_daily_stats,
    spot_price_dedup,
)
from gridmargin.operators.reports import compliance_rate
from gridmargin.operators.scope import DEFAULT_ZONES, non_redundant, study_scope
from gridmargin.plans.compliance import (
    ACER_DK_SCORES_SQL,
    NON_REDUNDANT_ROWS_SQL,
    ZONE_TRIM_SQL,
    acer_scores,
    load_domain,
    rate_sql,
)
from gridmargin.session import fresh_table_path, use_utc
from gridmargin.sources.files import read_table, read_text_files, write_table

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

# Plain decimal number after comma-to-dot and white-space trimming.
_NUM_SQL = (
    r"CASE WHEN regexp_full_match(regexp_replace(replace({c}, ',', '.'), "
    r"'^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') "
    r"THEN regexp_replace(replace({c}, ',', '.'), "
    r"'^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g')::DOUBLE END"
)

# Accepted time layouts, naive text read as UTC.
_TIME_SQL = (
    "(try_strptime(trim({c}), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', "
    "'%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S', "
    "'%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M', '%Y-%m-%d %H:%M:%SZ', '%Y-%m-%d %H:%M:%S.%fZ']) "
    "AT TIME ZONE 'UTC')"
)

PARSE_SPOT_PRICES_SQL = f"""
SELECT source_file, line_no, {_TIME_SQL.format(c='DateTimeUTC')} AS mtu, MapCode,
  {_NUM_SQL.format(c='PricePerMWh')} AS price, {_TIME_SQL.format(c='UpdateTimeUTC')} AS update_time,
  {_NUM_SQL.format(c='Sequence')} AS sequence
FROM day_ahead_price_raw
"""

# Tab-separated files held as rows: numbered lines, columns by trimmed header name.
SPOT_FOLDER_INGEST_SQL = r"""
WITH lines AS (
  SELECT file_name, string_split(regexp_replace(replace(content, chr(13), ''), '\n$', ''), chr(10)) AS l
  FROM spot_price_file
), split AS (
  SELECT file_name, unnest(range(2, len(l) + 1)) AS line_no, [trim(x) FOR x IN string_split(l[1], chr(9))] AS h, l
  FROM lines
), raw AS (
  SELECT file_name, line_no, string_split(l[line_no], chr(9)) AS v, v[list_position(h, 'DateTime(UTC)')] AS t,
    v[list_position(h, 'MapCode')] AS MapCode, v[list_position(h, 'Price[Currency/MWh]')] AS p,
    v[list_position(h, 'UpdateTime(UTC)')] AS u, v[list_position(h, 'Sequence')] AS s
  FROM split
)
""" + f"""
SELECT file_name, line_no, {_TIME_SQL.format(c='t')} AS mtu, MapCode, {_NUM_SQL.format(c='p')} AS price,
  {_TIME_SQL.format(c='u')} AS update_time, {_NUM_SQL.format(c='s')} AS sequence
FROM raw
"""

_VALID_PRICES_SQL = f"""
SELECT * FROM (
  SELECT *, {ZONE_TRIM_SQL.format(c='MapCode')} AS zone FROM ({PARSE_SPOT_PRICES_SQL}) p
) v WHERE mtu IS NOT NULL AND price IS NOT NULL AND zone IS NOT NULL
"""

SPOT_PRICE_DEDUP_SQL = f"""
SELECT mtu, zone, price, source_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY mtu, zone ORDER BY source_file, line_no) AS rn
  FROM ({_VALID_PRICES_SQL}) v
) d WHERE rn = 1
"""

SPOT_PRICE_QUARANTINE_SQL = f"""
SELECT source_file, line_no,
  CASE WHEN mtu IS NULL THEN 'bad_time' WHEN price IS NULL THEN 'bad_price' ELSE 'missing_zone' END AS reason,
  DateTimeUTC AS raw_time, PricePerMWh AS raw_price
FROM (
  SELECT r.DateTimeUTC, r.PricePerMWh, p.*, {ZONE_TRIM_SQL.format(c='p.MapCode')} AS zone
  FROM ({PARSE_SPOT_PRICES_SQL}) p JOIN day_ahead_price_raw r USING (source_file, line_no)
) q WHERE mtu IS NULL OR price IS NULL OR zone IS NULL
"""

SPOT_PRICE_CONFLICTS_SQL = f"""
SELECT mtu, zone, count(*) AS lines, count(DISTINCT price) AS prices, min(price) AS min_price,
  max(price) AS max_price
FROM ({_VALID_PRICES_SQL}) v GROUP BY mtu, zone HAVING count(DISTINCT price) >= 2
"""

SPOT_PRICE_DAILY_STATS_SQL = f"""
SELECT zone, CAST(mtu AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS mtus, min(price) AS min_price,
  max(price) AS max_price, avg(price) AS avg_price
FROM ({SPOT_PRICE_DEDUP_SQL}) d GROUP BY ALL
"""

CONVERGED_MTUS_SQL = f"""
WITH d AS ({SPOT_PRICE_DEDUP_SQL}),
rules(assessed_zone, zone, n) AS (
  VALUES ('DK1', 'DK1', 2), ('DK1', 'DK2', 2), ('DK2', 'DK1', 3), ('DK2', 'DK2', 3), ('DK2', 'SE4', 3)
)
SELECT assessed_zone, mtu FROM d JOIN rules USING (zone)
GROUP BY assessed_zone, mtu, n
HAVING count(DISTINCT zone) = n AND min(price) = max(price)
"""

PRICE_CONVERGENCE_FILTERED_ROWS_SQL = f"""
SELECT r.id, r.dateTimeUtc, r.zone AS biddingZoneFrom, r.cnecName, r.ratio
FROM (SELECT *, {ZONE_TRIM_SQL.format(c='biddingZoneFrom')} AS zone FROM ({NON_REDUNDANT_ROWS_SQL}) n) r
WHERE NOT EXISTS (
  SELECT 1 FROM ({CONVERGED_MTUS_SQL}) c WHERE c.assessed_zone = r.zone AND c.mtu = r.dateTimeUtc
)
"""

PRICE_CONVERGENCE_SCORES_SQL = f"""
SELECT dateTimeUtc, biddingZoneFrom, cnecName, cnecName AS worst_cnec, ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY biddingZoneFrom, dateTimeUtc ORDER BY ratio, id, cnecName) rn
  FROM ({PRICE_CONVERGENCE_FILTERED_ROWS_SQL}) f
  WHERE biddingZoneFrom IN ('DK1', 'DK2') AND dateTimeUtc IS NOT NULL AND cnecName IS NOT NULL
    AND ratio IS NOT NULL
) w WHERE rn = 1
"""

PRICE_CONVERGENCE_COMPLIANCE_RATE_SQL = rate_sql(PRICE_CONVERGENCE_SCORES_SQL)

PRICE_CONVERGENCE_FROM_FILES_SQL = PRICE_CONVERGENCE_COMPLIANCE_RATE_SQL.replace(
    PARSE_SPOT_PRICES_SQL, f"SELECT file_name AS source_file, * FROM ({SPOT_FOLDER_INGEST_SQL}) f")

_BORDER_VALUES_SQL = ", ".join(
    f"('{a}', '{b}'), ('{b}', '{a}')" for a, b in DEFAULT_BORDERS
)

PRICE_COUPLING_CLUSTERS_SQL = f"""
WITH RECURSIVE d AS ({SPOT_PRICE_DEDUP_SQL}),
borders(a, b) AS (VALUES {_BORDER_VALUES_SQL}),
open_borders AS (
  SELECT x.mtu, x.zone AS a, y.zone AS b FROM d x JOIN borders ON x.zone = borders.a
  JOIN d y ON y.mtu = x.mtu AND y.zone = borders.b AND x.price = y.price
),
reach(mtu, zone, other) AS (
  SELECT mtu, zone, zone FROM d
  UNION
  SELECT r.mtu, r.zone, o.b FROM reach r JOIN open_borders o ON o.mtu = r.mtu AND o.a = r.other
),
regions AS (SELECT mtu, zone, min(other) AS region FROM reach GROUP BY mtu, zone)
SELECT mtu, zone, region, count(*) OVER (PARTITION BY mtu, region) AS region_size FROM regions
"""

PRICE_CONVERGENCE_SHARE_SQL = f"""
WITH d AS ({SPOT_PRICE_DEDUP_SQL})
SELECT a.zone AS zone_a, b.zone AS zone_b, count(*) AS both_priced,
  count(*) FILTER (WHERE a.price = b.price) AS equal_mtus,
  (count(*) FILTER (WHERE a.price = b.price))::DOUBLE / count(*) AS share
FROM d a JOIN d b ON a.mtu = b.mtu AND a.zone < b.zone
GROUP BY ALL
"""

COMPLIANCE_BY_CONVERGENCE_SQL = f"""
SELECT biddingZoneFrom, converged, count(*) AS total_mtus, count(*) FILTER (WHERE ratio >= 0.7) AS compliant_mtus,
  CASE WHEN count(*) FILTER (WHERE ratio >= 0.7) = 0 THEN 0.0
       ELSE 100.0 * count(*) FILTER (WHERE ratio >= 0.7) / count(*) END AS pct
FROM (
  SELECT s.*, c.mtu IS NOT NULL AS converged
  FROM ({ACER_DK_SCORES_SQL}) s LEFT JOIN ({CONVERGED_MTUS_SQL}) c
    ON c.assessed_zone = s.biddingZoneFrom AND c.mtu = s.dateTimeUtc
) x GROUP BY ALL
"""

PRICE_COVERAGE_OF_DOMAIN_SQL = f"""
SELECT biddingZoneFrom, count(*) AS domain_mtus, count(d.price) AS priced_mtus,
  count(*) - count(d.price) AS unpriced_mtus
FROM ({ACER_DK_SCORES_SQL}) s LEFT JOIN ({SPOT_PRICE_DEDUP_SQL}) d
  ON d.zone = s.biddingZoneFrom AND d.mtu = s.dateTimeUtc
GROUP BY ALL
"""

# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------


def load_spot_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spot price lines (one row per text line, values as text)."""
    use_utc(spark)
    return read_table(spark, data_dir, "day_ahead_price_raw")


def parsed_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_spot_prices(load_spot_raw(spark, data_dir))


def dedup_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    return spot_price_dedup(parsed_spot(spark, data_dir))


def converged(spark: SparkSession, data_dir: str, rules=DEFAULT_CONVERGENCE_RULES) -> DataFrame:
    return converged_mtus(dedup_spot(spark, data_dir), rules)


def parse_spot_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed spot table from the raw lines, written as a table."""
    return write_table(parsed_spot(spark, data_dir), fresh_table_path(spark, "spot_prices"))


def spot_price_dedup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per MTU and trimmed zone, first valid line in file order."""
    return dedup_spot(spark, data_dir)


def spot_price_quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split parsed spot lines into the valid spot table and the quarantine table, in one pass.

    Lines are written once, partitioned by ``status``: ``status=valid`` holds
    the typed valid lines, ``status=quarantine`` the failing ones with their
    reason and raw text.  Returns the quarantine rows.
    """
    checked = check_spot_lines(load_spot_raw(spark, data_dir))
    written = write_table(checked, fresh_table_path(spark, "spot_prices_checked"), partition_by=["status"])
    return written.where(F.col("status") == "quarantine").select(
        "source_file", "line_no", "reason",
        F.col("DateTimeUTC").alias("raw_time"), F.col("PricePerMWh").alias("raw_price"),
    )


def spot_price_conflict_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """MTU and zone pairs whose valid lines disagree on the price."""
    return spot_price_conflicts(parsed_spot(spark, data_dir))


def spot_price_daily_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price statistics per zone from the de-duplicated prices."""
    return spot_price_daily_stats(dedup_spot(spark, data_dir))


def converged_mtu_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """MTUs at which each assessed zone's neighbourhood had exactly equal prices."""
    return converged(spark, data_dir)


def filtered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = non_redundant(study_scope(load_domain(spark, data_dir))).select(
        "id", "dateTimeUtc", "biddingZoneFrom", "cnecName", "ratio"
    )
    # Written first, so that its true, small size is known to the join.
    known = write_table(converged(spark, data_dir), fresh_table_path(spark, "converged_mtus"))
    return exclude_converged(rows, known)


def price_convergence_filtered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-redundant in-scope rows minus those of converged (zone, MTU) pairs."""
    return filtered_rows(spark, data_dir)


def exclude_converged_scores(scores: DataFrame, converged_keys: DataFrame) -> DataFrame:
    """Drop the (zone, MTU) scores whose neighbourhood prices converged.

    Convergence removes every row of a (zone, MTU), so removing its score
    afterwards gives the same scores as removing the rows first, with the
    anti-join on one row per (zone, MTU) instead of on constraint rows.
    """
    keys = converged_keys.select(
        F.col("assessed_zone").alias("biddingZoneFrom"), F.col("mtu").alias("dateTimeUtc")
    )
    return scores.join(keys, ["biddingZoneFrom", "dateTimeUtc"], "left_anti")


def non_redundant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst non-redundant in-scope constraint of DK1 and DK2 per MTU (zone trimmed)."""
    rows = non_redundant(study_scope(load_domain(spark, data_dir)))
    return worst_constraint_scores(rows, zones=DEFAULT_ZONES)


def price_convergence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclude_converged_scores(non_redundant_scores(spark, data_dir), converged(spark, data_dir))


def _rate_outside_convergence(spark: SparkSession, data_dir: str, prices: DataFrame, name: str) -> DataFrame:
    """Write the converged MTUs of typed prices (partitioned by assessed zone) and the rate without them."""
    known = write_table(converged_mtus(spot_price_dedup(prices)), fresh_table_path(spark, "converged_mtus"),
                        partition_by=["assessed_zone"])
    scores = exclude_converged_scores(non_redundant_scores(spark, data_dir), known)
    return write_table(compliance_rate(scores), fresh_table_path(spark, name))


def price_convergence_compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACER compliance over non-redundant constraints, ignoring price-converged MTUs.

    Writes the converged MTU table of every assessed zone (partitioned by
    zone) and the per-zone rate table.
    """
    return _rate_outside_convergence(spark, data_dir, parsed_spot(spark, data_dir), "price_convergence_rate")


def price_convergence_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole price-convergence study from published price files and the domain.

    Writes the typed spot table, the converged MTUs and the rate per zone, and
    returns the last.  Without converged MTUs nothing is left out.
    """
    use_utc(spark)
    prices = write_table(spot_file_prices(read_text_files(spark, data_dir, "spot_price_file")),
                         fresh_table_path(spark, "spot_prices_from_files"))
    return _rate_outside_convergence(spark, data_dir, prices.withColumnRenamed("file_name", "source_file"),
                                     "price_convergence_rate_from_files")


def price_convergence_share_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of zones had exactly equal prices when both were priced."""
    return price_convergence_share(dedup_spot(spark, data_dir))


def price_coupling_cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price regions per MTU over borders with exactly equal prices."""
    return price_coupling_clusters(dedup_spot(spark, data_dir))


def compliance_by_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACER compliance per zone, split by whether the MTU's neighbourhood prices converged."""
    scores = acer_scores(spark, data_dir)
    conv = converged(spark, data_dir).select(
        F.col("assessed_zone").alias("biddingZoneFrom"), F.col("mtu").alias("dateTimeUtc"),
        F.lit(True).alias("_conv"),
    )
    flagged = scores.join(conv, ["biddingZoneFrom", "dateTimeUtc"], "left").withColumn(
        "converged", F.coalesce(F.col("_conv"), F.lit(False))
    )
    return compliance_rate(flagged, by={"converged": F.col("converged")}).select(
        "biddingZoneFrom", "converged", "total_mtus", "compliant_mtus", "pct"
    )


def price_coverage_of_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, scored MTUs with a spot price at exactly the same instant."""
    mtus = acer_scores(spark, data_dir).select("biddingZoneFrom", "dateTimeUtc").distinct()
    prices = dedup_spot(spark, data_dir).select(
        F.col("zone").alias("biddingZoneFrom"), F.col("mtu").alias("dateTimeUtc"),
        F.lit(1).alias("_priced"),
    )
    joined = mtus.join(prices, ["biddingZoneFrom", "dateTimeUtc"], "left")
    counts = joined.groupBy("biddingZoneFrom").agg(
        F.count("*").alias("domain_mtus"), F.count("_priced").alias("priced_mtus")
    )
    return counts.withColumn("unpriced_mtus", F.col("domain_mtus") - F.col("priced_mtus"))
