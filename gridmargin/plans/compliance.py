"""Compliance jobs on the flow-based domain: row sets, MTU scores and reports.

Every job takes the Spark session and the folder holding the input tables,
runs on Spark and returns a DataFrame.  Jobs whose output is a published
table also write it (Parquet, under the session's output folder) and return
the written copy.

Each job has a reference query in DuckDB SQL beside it (``*_SQL``), written
against views named like the input tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.operators.methods import (
    cnec_hours_scores,
    market_weighted_scores,
    worst_constraint_scores,
)
from gridmargin.operators.reports import (
    band_distribution,
    compliance_rate,
    day_of,
    month_of,
    percentage,
    rollup_rates,
    threshold_sensitivity,
)
from gridmargin.operators.scope import (
    DEFAULT_ZONES,
    capacity_weights,
    non_redundant,
    shadow_price_adjust,
    study_scope,
)
from gridmargin.session import fresh_table_path, use_utc
from gridmargin.sources.files import scan_domain, table_path, write_table

# ---------------------------------------------------------------------------
# Shared SQL fragments of the reference queries (DuckDB dialect).
# ---------------------------------------------------------------------------

# Unicode white-space trim of a zone code; an empty result is NULL.
ZONE_TRIM_SQL = (
    r"NULLIF(regexp_replace({c}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g'), '')"
)

# In-scope domain rows with every input column and the margin ratio.
SCOPED_DOMAIN_SQL = r"""
SELECT *,
  CASE WHEN isnan(ram) OR isnan(aac) OR isnan(fmax) THEN NULL
       WHEN fmax = 0 THEN CASE WHEN ram + aac > 0 THEN 'inf'::DOUBLE
                               WHEN ram + aac < 0 THEN '-inf'::DOUBLE END
       ELSE (ram + aac) / fmax END AS ratio
FROM flow_domain
WHERE tso = 'DK_TSO' AND cnecType = 'BRANCH' AND (fmax IS NULL OR isnan(fmax) OR fmax <> 0)
"""

STUDY_SCOPE_SQL = f"""
SELECT id, dateTimeUtc, biddingZoneFrom, cnecName, fmax, ram, aac, shadowPrice, nonRedundant, ratio
FROM ({SCOPED_DOMAIN_SQL}) d
"""

_ACER_ROWS = f"""
SELECT dateTimeUtc, {ZONE_TRIM_SQL.format(c='biddingZoneFrom')} AS zone, cnecName, ratio, id
FROM ({STUDY_SCOPE_SQL}) s
"""

ACER_MTU_SCORES_SQL = f"""
SELECT dateTimeUtc, zone AS biddingZoneFrom, cnecName, cnecName AS worst_cnec, ratio
FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, dateTimeUtc ORDER BY ratio, id, cnecName) AS rn
  FROM ({_ACER_ROWS}) r
  WHERE dateTimeUtc IS NOT NULL AND zone IS NOT NULL AND cnecName IS NOT NULL AND ratio IS NOT NULL
) w WHERE rn = 1
"""

ACER_DK_SCORES_SQL = f"""
SELECT * FROM ({ACER_MTU_SCORES_SQL}) a WHERE biddingZoneFrom IN ('DK1', 'DK2')
"""

CNEC_HOURS_MTU_SCORES_SQL = f"""
SELECT dateTimeUtc, biddingZoneFrom, CAST(NULL AS VARCHAR) AS worst_cnec,
  (count(DISTINCT cnecName) - count(*) FILTER (WHERE NOT ratio >= 0.7))::DOUBLE
    / count(DISTINCT cnecName) AS ratio
FROM ({STUDY_SCOPE_SQL}) s
WHERE biddingZoneFrom IN ('DK1', 'DK2') AND dateTimeUtc IS NOT NULL AND cnecName IS NOT NULL
  AND ratio IS NOT NULL
GROUP BY biddingZoneFrom, dateTimeUtc
"""

CAPACITY_WEIGHTS_SQL = f"""
SELECT id, dateTimeUtc, biddingZoneFrom, cnecName, ratio, ratio >= 0.7 AS compliant,
  w AS weight,
  CASE WHEN ratio >= 0.7 THEN w ELSE 0.0 END AS weight_compliant,
  CASE WHEN ratio >= 0.7 THEN 0.0 ELSE w END AS weight_noncompliant
FROM (
  SELECT *, COALESCE(CASE WHEN isnan(ram) THEN NULL ELSE ram END, 0.0)
          + COALESCE(CASE WHEN isnan(aac) THEN NULL ELSE aac END, 0.0) AS w
  FROM ({STUDY_SCOPE_SQL}) s
  WHERE biddingZoneFrom IN ('DK1', 'DK2') AND dateTimeUtc IS NOT NULL AND cnecName IS NOT NULL
    AND ratio IS NOT NULL
) x
"""

MARKET_WEIGHTED_MTU_SCORES_SQL = f"""
SELECT dateTimeUtc, biddingZoneFrom, CAST(NULL AS VARCHAR) AS worst_cnec,
  CASE WHEN c + u = 0 THEN CASE WHEN c > 0 THEN 'inf'::DOUBLE WHEN c < 0 THEN '-inf'::DOUBLE END
       ELSE c / (c + u) END AS ratio
FROM (
  SELECT dateTimeUtc, biddingZoneFrom, sum(weight_compliant) AS c, sum(weight_noncompliant) AS u
  FROM ({CAPACITY_WEIGHTS_SQL}) w GROUP BY biddingZoneFrom, dateTimeUtc
) g
"""

SHADOW_PRICE_ADJUSTED_ROWS_SQL = f"""
SELECT dateTimeUtc, biddingZoneFrom, cnecName, CAST(NULL AS VARCHAR) AS worst_cnec,
  CASE WHEN sp > 0 THEN ratio ELSE 1.0 END AS ratio, sp AS shadowPrice
FROM (
  SELECT *, COALESCE(CASE WHEN isnan(shadowPrice) THEN NULL ELSE shadowPrice END, 0.0) AS sp
  FROM ({STUDY_SCOPE_SQL}) s
  WHERE biddingZoneFrom IN ('DK1', 'DK2') AND dateTimeUtc IS NOT NULL AND cnecName IS NOT NULL
) x
"""

SHADOW_ACER_MTU_SCORES_SQL = f"""
SELECT dateTimeUtc, biddingZoneFrom, cnecName, cnecName AS worst_cnec, ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY biddingZoneFrom, dateTimeUtc ORDER BY ratio, cnecName) rn
  FROM ({SHADOW_PRICE_ADJUSTED_ROWS_SQL}) a WHERE ratio IS NOT NULL
) w WHERE rn = 1
"""

SHADOW_CNEC_HOURS_MTU_SCORES_SQL = f"""
SELECT dateTimeUtc, biddingZoneFrom, CAST(NULL AS VARCHAR) AS worst_cnec,
  (count(DISTINCT cnecName) - count(*) FILTER (WHERE NOT ratio >= 0.7))::DOUBLE
    / count(DISTINCT cnecName) AS ratio
FROM ({SHADOW_PRICE_ADJUSTED_ROWS_SQL}) a
WHERE ratio IS NOT NULL
GROUP BY biddingZoneFrom, dateTimeUtc
"""

NON_REDUNDANT_ROWS_SQL = f"""
SELECT id, dateTimeUtc, biddingZoneFrom, cnecName, ratio FROM ({STUDY_SCOPE_SQL}) s WHERE nonRedundant
"""


def rate_sql(scores_sql: str, extra_keys: str = "", extra_select: str = "") -> str:
    """Reference SQL of a compliance rate over a scores query."""
    keys = f", {extra_keys}" if extra_keys else ""
    return f"""
SELECT biddingZoneFrom{keys}, count(*) AS total_mtus, count(*) FILTER (WHERE ok) AS compliant_mtus,
  CASE WHEN count(*) FILTER (WHERE ok) = 0 THEN 0.0
       ELSE 100.0 * count(*) FILTER (WHERE ok) / count(*) END AS pct
FROM (
  SELECT biddingZoneFrom, dateTimeUtc{extra_select}, bool_or(ratio >= 0.7) AS ok
  FROM ({scores_sql}) sc
  WHERE ratio IS NOT NULL AND dateTimeUtc IS NOT NULL AND biddingZoneFrom IS NOT NULL
  GROUP BY ALL
) m GROUP BY ALL
"""


def band_sql(scores_sql: str) -> str:
    """Reference SQL of the MACZT band table over a scores query."""
    return f"""
WITH s AS (
  SELECT * FROM ({scores_sql}) x
  WHERE ratio IS NOT NULL AND dateTimeUtc IS NOT NULL AND biddingZoneFrom IN ('DK1', 'DK2')
), t AS (
  SELECT biddingZoneFrom, count(DISTINCT dateTimeUtc) AS total FROM s GROUP BY ALL
), b(band_index, band, lo, hi) AS (
  VALUES (0, 'MACZT < 20%', '-inf'::DOUBLE, 0.2), (1, '20% ≤ MACZT < 50%', 0.2, 0.5),
         (2, '50% ≤ MACZT < 70%', 0.5, 0.7), (3, 'MACZT ≥ 70%', 0.7, 'inf'::DOUBLE)
)
SELECT t.biddingZoneFrom, b.band_index::INTEGER AS band_index, b.band,
  100.0 * (SELECT count(*) FROM s WHERE s.biddingZoneFrom = t.biddingZoneFrom
           AND s.ratio >= b.lo AND s.ratio < b.hi AND s.ratio >= 0.7) / t.total AS pct_compliant,
  100.0 * (SELECT count(*) FROM s WHERE s.biddingZoneFrom = t.biddingZoneFrom
           AND s.ratio >= b.lo AND s.ratio < b.hi AND s.ratio < 0.7) / t.total AS pct_noncompliant
FROM t, b
"""


ACER_COMPLIANCE_RATE_SQL = rate_sql(ACER_DK_SCORES_SQL)
ACER_BAND_DISTRIBUTION_SQL = band_sql(ACER_DK_SCORES_SQL)
CNEC_HOURS_COMPLIANCE_RATE_SQL = rate_sql(CNEC_HOURS_MTU_SCORES_SQL)
CNEC_HOURS_BAND_DISTRIBUTION_SQL = band_sql(CNEC_HOURS_MTU_SCORES_SQL)
MARKET_WEIGHTED_COMPLIANCE_RATE_SQL = rate_sql(MARKET_WEIGHTED_MTU_SCORES_SQL)
MARKET_WEIGHTED_BAND_DISTRIBUTION_SQL = band_sql(MARKET_WEIGHTED_MTU_SCORES_SQL)
SHADOW_ACER_COMPLIANCE_RATE_SQL = rate_sql(SHADOW_ACER_MTU_SCORES_SQL)
SHADOW_CNEC_HOURS_COMPLIANCE_RATE_SQL = rate_sql(SHADOW_CNEC_HOURS_MTU_SCORES_SQL)
SHADOW_CNEC_HOURS_BAND_DISTRIBUTION_SQL = band_sql(SHADOW_CNEC_HOURS_MTU_SCORES_SQL)

MONTHLY_COMPLIANCE_TREND_SQL = rate_sql(
    ACER_DK_SCORES_SQL, "month",
    ", CAST(date_trunc('month', dateTimeUtc AT TIME ZONE 'UTC') AS DATE) AS month",
)
DAILY_COMPLIANCE_SQL = rate_sql(
    ACER_DK_SCORES_SQL, "day", ", CAST(dateTimeUtc AT TIME ZONE 'UTC' AS DATE) AS day",
)

THRESHOLD_SENSITIVITY_SQL = f"""
WITH s AS (SELECT * FROM ({ACER_DK_SCORES_SQL}) a),
th(threshold) AS (VALUES (0.50::DOUBLE), (0.55::DOUBLE), (0.60::DOUBLE), (0.65::DOUBLE),
  (0.70::DOUBLE), (0.75::DOUBLE), (0.80::DOUBLE), (0.85::DOUBLE), (0.90::DOUBLE))
SELECT biddingZoneFrom, threshold, count(DISTINCT dateTimeUtc) AS total_mtus,
  count(DISTINCT dateTimeUtc) FILTER (WHERE ratio >= threshold) AS compliant_mtus,
  CASE WHEN count(DISTINCT dateTimeUtc) FILTER (WHERE ratio >= threshold) = 0 THEN 0.0
       ELSE 100.0 * count(DISTINCT dateTimeUtc) FILTER (WHERE ratio >= threshold)
            / count(DISTINCT dateTimeUtc) END AS pct
FROM s, th GROUP BY ALL
"""

COMPLIANCE_ROLLUP_SQL = f"""
WITH m AS (
  SELECT biddingZoneFrom, CAST(date_trunc('month', dateTimeUtc AT TIME ZONE 'UTC') AS DATE) AS month,
         ratio >= 0.7 AS ok
  FROM ({ACER_DK_SCORES_SQL}) a
)
SELECT CASE WHEN grouping(biddingZoneFrom) = 1 THEN 'total'
            WHEN grouping(month) = 1 THEN 'zone' ELSE 'zone_month' END AS level,
  biddingZoneFrom, month, count(*) AS total_mtus, count(*) FILTER (WHERE ok) AS compliant_mtus,
  100.0 * count(*) FILTER (WHERE ok) / count(*) AS pct
FROM m GROUP BY ROLLUP (biddingZoneFrom, month)
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT biddingZoneFrom, hour, count(*) AS total_mtus, count(*) FILTER (WHERE ratio >= 0.7) AS compliant_mtus,
  CASE WHEN count(*) FILTER (WHERE ratio >= 0.7) = 0 THEN 0.0
       ELSE 100.0 * count(*) FILTER (WHERE ratio >= 0.7) / count(*) END AS pct,
  avg(ratio) FILTER (WHERE isfinite(ratio)) AS mean_ratio
FROM (SELECT *, CAST(hour(dateTimeUtc AT TIME ZONE 'UTC') AS INTEGER) AS hour FROM ({ACER_DK_SCORES_SQL}) a) h
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Building blocks shared by the jobs.
# ---------------------------------------------------------------------------

def load_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow-based domain folder of a data folder, read with UTC semantics."""
    use_utc(spark)
    return scan_domain(spark, table_path(data_dir, "flow_domain"))


def scoped_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_scope(load_domain(spark, data_dir))


def acer_scores(spark: SparkSession, data_dir: str, zones=DEFAULT_ZONES, carry=()) -> DataFrame:
    return worst_constraint_scores(scoped_domain(spark, data_dir), zones=zones, carry=carry)


def cnec_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return cnec_hours_scores(scoped_domain(spark, data_dir))


def market_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_weighted_scores(scoped_domain(spark, data_dir))


def shadow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return shadow_price_adjust(scoped_domain(spark, data_dir))


def shadow_acer(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_constraint_scores(shadow_rows(spark, data_dir), zones=None, tie_breakers=(),
                                   trim=False)


def shadow_cnec_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return cnec_hours_scores(shadow_rows(spark, data_dir))


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, fresh_table_path(spark, name))


# ---------------------------------------------------------------------------
# Row sets and MTU scores.
# ---------------------------------------------------------------------------

def study_scope_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope domain rows (study operator, branch constraints, usable fmax) with their ratio."""
    return scoped_domain(spark, data_dir).select(
        "id", "dateTimeUtc", "biddingZoneFrom", "cnecName", "fmax", "ram", "aac",
        "shadowPrice", "nonRedundant", "ratio",
    )


def acer_mtu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst constraint of every zone and MTU, all zones; ties go to the smallest record id."""
    return acer_scores(spark, data_dir, zones=None)


def cnec_hours_mtu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint-hours share of DK1 and DK2 per MTU."""
    return cnec_hours(spark, data_dir)


def market_weighted_mtu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of offered capacity on compliant constraints, DK1 and DK2 per MTU."""
    return market_weighted(spark, data_dir)


def capacity_weight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope DK1 and DK2 rows with their compliant and non-compliant capacity weights."""
    rows = scoped_domain(spark, data_dir).where(
        F.col("biddingZoneFrom").isin(list(DEFAULT_ZONES))
        & F.col("dateTimeUtc").isNotNull() & F.col("cnecName").isNotNull()
        & F.col("ratio").isNotNull()
    )
    return capacity_weights(rows).select(
        "id", "dateTimeUtc", "biddingZoneFrom", "cnecName", "ratio", "compliant", "weight",
        "weight_compliant", "weight_noncompliant",
    )


def shadow_price_adjusted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """DK1 and DK2 rows with non-binding constraints forgiven (ratio 1.0)."""
    return shadow_rows(spark, data_dir)


def shadow_acer_mtu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst constraint per zone and MTU after the shadow price rule; ties to the smallest name."""
    return shadow_acer(spark, data_dir)


def shadow_cnec_hours_mtu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint-hours share per zone and MTU after the shadow price rule."""
    return shadow_cnec_hours(spark, data_dir)


def non_redundant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope rows flagged non-redundant: the input of the price-convergence method."""
    return non_redundant(scoped_domain(spark, data_dir)).select(
        "id", "dateTimeUtc", "biddingZoneFrom", "cnecName", "ratio"
    )


# ---------------------------------------------------------------------------
# Reports.
# ---------------------------------------------------------------------------

def acer_compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of MTUs whose worst in-scope constraint offers at least 70% of its capacity."""
    return _published(spark, compliance_rate(acer_scores(spark, data_dir)), "acer_compliance_rate")


def acer_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACZT band table of the worst-constraint ratios of DK1 and DK2."""
    return _published(spark, band_distribution(acer_scores(spark, data_dir)),
                      "acer_band_distribution")


def cnec_hours_compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of MTUs in which at least 70% of constraints (constraint-hours share) reach 70%."""
    return _published(spark, compliance_rate(cnec_hours(spark, data_dir)),
                      "cnec_hours_compliance_rate")


def cnec_hours_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACZT band table of the constraint-hours shares."""
    return band_distribution(cnec_hours(spark, data_dir))


def market_weighted_compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of MTUs in which at least 70% of offered capacity lies on compliant constraints."""
    return _published(spark, compliance_rate(market_weighted(spark, data_dir)),
                      "market_weighted_compliance_rate")


def market_weighted_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACZT band table of the market-weighted shares."""
    return band_distribution(market_weighted(spark, data_dir))


def shadow_acer_compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACER compliance after forgiving non-binding constraints."""
    return _published(spark, compliance_rate(shadow_acer(spark, data_dir)),
                      "shadow_acer_compliance_rate")


def shadow_cnec_hours_compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint-hours compliance after forgiving non-binding constraints."""
    return _published(spark, compliance_rate(shadow_cnec_hours(spark, data_dir)),
                      "shadow_cnec_hours_compliance_rate")


def shadow_cnec_hours_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACZT band table of the shadow-adjusted constraint-hours shares."""
    return band_distribution(shadow_cnec_hours(spark, data_dir))


def monthly_compliance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACER compliance per zone and UTC calendar month."""
    return compliance_rate(acer_scores(spark, data_dir), by={"month": month_of()})


def threshold_sensitivity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACER compliance per zone at thresholds 0.50 to 0.90."""
    return threshold_sensitivity(acer_scores(spark, data_dir))


def compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliant MTU counts by zone and month, with zone subtotals and a grand total."""
    return rollup_rates(acer_scores(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACER compliance and mean worst ratio by UTC hour of day."""
    scores = acer_scores(spark, data_dir)
    finite = F.when(~F.col("ratio").isin(float("inf"), float("-inf")), F.col("ratio"))
    counts = scores.groupBy("biddingZoneFrom", F.hour("dateTimeUtc").alias("hour")).agg(
        F.count("*").alias("total_mtus"),
        F.count_if(F.col("ratio") >= F.lit(0.7)).alias("compliant_mtus"),
        F.avg(finite).alias("mean_ratio"),
    )
    return counts.select(
        "biddingZoneFrom", F.col("hour").cast("int").alias("hour"), "total_mtus",
        "compliant_mtus", percentage("compliant_mtus", "total_mtus").alias("pct"), "mean_ratio",
    )


def daily_compliance(scores: DataFrame) -> DataFrame:
    """Daily ACER compliance per zone."""
    return compliance_rate(scores, by={"day": day_of()})
