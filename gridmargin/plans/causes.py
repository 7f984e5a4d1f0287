"""Why market time units miss the target, and what would change that.

These jobs take the compliance scores apart: which constraint alone keeps an
MTU below the target, what republished data changed, how far a month is from
its target share, and where the scoring methods disagree.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmargin.functions.columns import margin_ratio, nan_to_null, trim_zone, zone_list
from gridmargin.operators.methods import all_method_scores
from gridmargin.operators.reports import month_of, ordered, percentage
from gridmargin.operators.scope import (
    DEFAULT_THRESHOLD,
    DEFAULT_ZONES,
    STUDY_CNEC_TYPE,
    STUDY_TSO,
    compliance_flag,
    in_study_scope,
    study_scope,
)
from gridmargin.plans import compliance as C
from gridmargin.plans.domain import NATURAL_KEY
from gridmargin.session import fresh_table_path, use_utc
from gridmargin.sources.files import scan_domain, table_path, write_table

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

SOLE_BLOCKING_CNECS_SQL = f"""
WITH r AS (
  SELECT dateTimeUtc AS mtu, {C.ZONE_TRIM_SQL.format(c='biddingZoneFrom')} AS zone, cnecName, ratio
  FROM ({C.STUDY_SCOPE_SQL}) s WHERE dateTimeUtc IS NOT NULL AND ratio IS NOT NULL
), b AS (SELECT DISTINCT zone, mtu, cnecName FROM r WHERE ratio < 0.7 AND zone IN ('DK1', 'DK2')),
alone AS (SELECT zone, mtu FROM b GROUP BY zone, mtu HAVING count(*) = 1),
t AS (SELECT zone, count(DISTINCT mtu) AS total FROM r GROUP BY zone),
bad AS (SELECT zone, count(DISTINCT mtu) AS missed FROM b GROUP BY zone)
SELECT zone AS biddingZoneFrom, cnecName, count(*) AS blocked_mtus, count(alone.mtu) AS sole_mtus,
  100.0 * (any_value(total) - any_value(missed) + count(alone.mtu)) / any_value(total) AS pct_if_relieved
FROM b LEFT JOIN alone USING (zone, mtu) JOIN t USING (zone) JOIN bad USING (zone)
GROUP BY zone, cnecName
"""


def _version_scores_sql(direction: str) -> str:
    """Scores over one version of each constraint key: the first (ASC) or the latest (DESC)."""
    version = f"""(SELECT * EXCLUDE (version) FROM (
      SELECT *, row_number() OVER (PARTITION BY dateTimeUtc, tso, cnecName, contName, direction
                                   ORDER BY publicationTimeUtc {direction}, id {direction}) AS version
      FROM flow_domain) v WHERE version = 1) d"""
    return C.ACER_DK_SCORES_SQL.replace("FROM flow_domain\n", f"FROM {version}\n")


CORRECTION_IMPACT_SQL = f"""
SELECT biddingZoneFrom, count(*) AS mtus, count(*) FILTER (WHERE a) AS compliant_first,
  count(*) FILTER (WHERE b) AS compliant_latest, count(*) FILTER (WHERE b AND NOT a) AS gained_mtus,
  count(*) FILTER (WHERE a AND NOT b) AS lost_mtus, 100.0 * count(*) FILTER (WHERE a) / count(*) AS pct_first,
  100.0 * count(*) FILTER (WHERE b) / count(*) AS pct_latest
FROM (
  SELECT f.biddingZoneFrom, f.ratio >= 0.7 AS a, l.ratio >= 0.7 AS b
  FROM ({_version_scores_sql('ASC')}) f JOIN ({_version_scores_sql('DESC')}) l USING (biddingZoneFrom, dateTimeUtc)
) x GROUP BY ALL
"""

COMPLIANCE_GAP_TO_TARGET_SQL = f"""
WITH s AS (
  SELECT biddingZoneFrom, CAST(date_trunc('month', dateTimeUtc AT TIME ZONE 'UTC') AS DATE) AS month, worst_cnec,
    ratio >= 0.7 AS ok
  FROM ({C.ACER_DK_SCORES_SQL}) a
), m AS (
  SELECT biddingZoneFrom, month, count(*) AS total_mtus, count(*) FILTER (WHERE ok) AS compliant_mtus
  FROM s GROUP BY ALL
), w AS (
  SELECT biddingZoneFrom, month, worst_cnec, count(*) AS limited_mtus FROM s WHERE NOT ok GROUP BY ALL
)
SELECT biddingZoneFrom, month, CAST(row_number() OVER (
    PARTITION BY biddingZoneFrom, month ORDER BY limited_mtus DESC, worst_cnec) AS INTEGER) AS rank,
  total_mtus, compliant_mtus, greatest(0, (7 * total_mtus + 9) // 10 - compliant_mtus) AS missing_mtus, worst_cnec,
  coalesce(limited_mtus, 0) AS limited_mtus
FROM m LEFT JOIN w USING (biddingZoneFrom, month)
"""

_OTHER_METHODS_SQL = {
    "cnec_hours": C.CNEC_HOURS_MTU_SCORES_SQL,
    "shadow_acer": C.SHADOW_ACER_MTU_SCORES_SQL,
    "shadow_cnec_hours": C.SHADOW_CNEC_HOURS_MTU_SCORES_SQL,
}

METHOD_DISAGREEMENT_SQL = " UNION ALL ".join(f"""
SELECT '{method}' AS method, a.biddingZoneFrom, a.dateTimeUtc, a.ratio AS acer_ratio, m.ratio AS method_ratio,
  a.worst_cnec
FROM ({C.ACER_DK_SCORES_SQL}) a JOIN ({sql}) m USING (biddingZoneFrom, dateTimeUtc)
WHERE (a.ratio >= 0.7) <> (m.ratio >= 0.7)
""" for method, sql in _OTHER_METHODS_SQL.items())

VALIDATION_REDUCTION_IMPACT_SQL = f"""
WITH r AS (
  SELECT dateTimeUtc AS mtu, {C.ZONE_TRIM_SQL.format(c='biddingZoneFrom')} AS zone, (ram + aac) / fmax AS ratio,
    CASE WHEN iva > 0 AND NOT isnan(iva) THEN iva END AS mw,
    coalesce({C.ZONE_TRIM_SQL.format(c='justification')}, 'none stated') AS reason, (ram + iva + aac) / fmax AS unreduced
  FROM flow_domain_late
  WHERE tso = 'DK_TSO' AND cnecType = 'BRANCH' AND fmax <> 0 AND dateTimeUtc IS NOT NULL AND isfinite((ram + aac) / fmax)
), lost AS (
  SELECT zone, mtu FROM r GROUP BY ALL
  HAVING min(ratio) < 0.7 AND min(CASE WHEN mw IS NULL THEN ratio ELSE unreduced END) >= 0.7
)
SELECT zone AS biddingZoneFrom, reason, count(*) AS reduced_rows, count(DISTINCT mtu) AS reduced_mtus,
  sum(mw) AS reduced_mw, count(DISTINCT lost.mtu) FILTER (WHERE ratio < 0.7) AS lost_mtus
FROM r LEFT JOIN lost USING (zone, mtu) WHERE mw IS NOT NULL AND zone IN ('DK1', 'DK2') GROUP BY ALL
"""

# ---------------------------------------------------------------------------
# Operators.
# ---------------------------------------------------------------------------


def sole_blockers(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD, zones=DEFAULT_ZONES) -> DataFrame:
    """Per zone and constraint: MTUs it keeps below the threshold, and those it alone does.

    ``rows`` are in-scope rows with their ratio.  A constraint blocks an MTU
    when any of its rows there is below the threshold.  The smallest and the
    largest blocking name of an MTU tell whether its blocker is alone, so no
    names are collected.  ``pct_if_relieved`` is the zone's compliance if the
    constraint had never been short.
    """
    valid = rows.withColumn("_zone", trim_zone("biddingZoneFrom")).where(
        F.col("_zone").isin(zone_list(zones)) & F.col("dateTimeUtc").isNotNull()
        & F.col("cnecName").isNotNull() & F.col("ratio").isNotNull())
    per_name = valid.groupBy("_zone", "dateTimeUtc", "cnecName").agg(
        F.bool_or(~compliance_flag("ratio", threshold)).alias("_blocks"))
    mtu = Window.partitionBy("_zone", "dateTimeUtc")
    blocker = F.when(F.col("_blocks"), F.col("cnecName"))
    placed = per_name.select(
        "*", F.min(blocker).over(mtu).alias("_low"), F.max(blocker).over(mtu).alias("_high"),
        (F.col("cnecName") == F.min("cnecName").over(mtu)).alias("_counts"))  # one row stands for the MTU
    per_cnec = placed.groupBy("_zone", "cnecName").agg(
        F.count_if("_blocks").alias("blocked_mtus"),
        F.count_if(F.col("_blocks") & (F.col("_low") == F.col("_high"))).alias("sole_mtus"),
        F.count_if("_counts").alias("_mtus"),
        F.count_if(F.col("_counts") & F.col("_low").isNull()).alias("_ok"))
    zone = Window.partitionBy("_zone")  # one row per constraint name
    totals = per_cnec.withColumns({"_total": F.sum("_mtus").over(zone), "_compliant": F.sum("_ok").over(zone)})
    return totals.where("blocked_mtus > 0").select(
        F.col("_zone").alias("biddingZoneFrom"), "cnecName", "blocked_mtus", "sole_mtus",
        percentage(F.col("_compliant") + F.col("sole_mtus"), "_total").alias("pct_if_relieved"))


def correction_impact(domain: DataFrame, threshold: float = DEFAULT_THRESHOLD, zones=DEFAULT_ZONES,
                      tso: str = STUDY_TSO, cnec_type: str = STUDY_CNEC_TYPE) -> DataFrame:
    """How republished rows changed each zone's ACER compliance.

    Per constraint key the first and the latest version are found in one
    aggregation.  Each set of versions is scored by its worst constraint, and
    MTUs scored in both are compared.  The operator is part of the key, so
    rows of others are left out before the aggregation; everything else may
    change between versions and is checked afterwards.
    """
    keyed = domain.where((F.col("tso") == F.lit(tso)) & F.col("dateTimeUtc").isNotNull()
                         & F.col("cnecName").isNotNull())
    in_scope = in_study_scope(tso, cnec_type)
    version = F.struct(
        "publicationTimeUtc", "id", trim_zone("biddingZoneFrom").alias("zone"),
        F.when(in_scope, margin_ratio()).alias("ratio"))
    versions = keyed.groupBy(*NATURAL_KEY).agg(F.min(version).alias("_first"), F.max(version).alias("_latest"))
    sides = versions.select("dateTimeUtc", F.explode(F.array(
        F.struct(F.col("_first.zone").alias("zone"), F.col("_first.ratio").alias("first"),
                 F.lit(None).cast("double").alias("latest")),
        F.struct(F.col("_latest.zone").alias("zone"), F.lit(None).cast("double").alias("first"),
                 F.col("_latest.ratio").alias("latest")))).alias("_s")).select("dateTimeUtc", "_s.*")
    scores = sides.where(F.col("zone").isin(zone_list(zones))).groupBy("zone", "dateTimeUtc").agg(
        F.min("first").alias("first"), F.min("latest").alias("latest")).where(
        F.col("first").isNotNull() & F.col("latest").isNotNull())
    before, after = (compliance_flag(c, threshold) for c in ("first", "latest"))
    counts = scores.groupBy(F.col("zone").alias("biddingZoneFrom")).agg(
        F.count("*").alias("mtus"), F.count_if(before).alias("compliant_first"),
        F.count_if(after).alias("compliant_latest"), F.count_if(after & ~before).alias("gained_mtus"),
        F.count_if(before & ~after).alias("lost_mtus"))
    return counts.select("*", percentage("compliant_first", "mtus").alias("pct_first"),
                         percentage("compliant_latest", "mtus").alias("pct_latest"))


def gap_to_target(scores: DataFrame, target: float | str | Fraction = 0.7,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per zone and month: MTUs missing to a target share, and the constraints that limited the others.

    ``missing_mtus`` is the least whole number that lifts the share to
    ``target``, which is taken at its decimal value and compared in whole
    numbers.  A month without limited MTUs gives one row without a constraint.
    """
    share = Fraction(str(target))
    limiting = F.when(~compliance_flag("ratio", threshold), F.col("worst_cnec"))
    counts = scores.groupBy("biddingZoneFrom", month_of().alias("month"), limiting.alias("worst_cnec")).agg(
        F.count("*").alias("_n"))
    month = Window.partitionBy("biddingZoneFrom", "month")  # one row per constraint name
    limited = F.col("worst_cnec").isNotNull()
    totals = counts.withColumns({
        "total_mtus": F.sum("_n").over(month),
        "compliant_mtus": F.coalesce(F.sum(F.when(~limited, F.col("_n"))).over(month), F.lit(0)),
        "rank": F.row_number().over(month.orderBy(F.asc(~limited), F.desc("_n"), "worst_cnec")),
    })
    needed = F.expr(f"(total_mtus * {share.numerator}L + {share.denominator - 1}L) div {share.denominator}L")
    return totals.where(limited | (F.col("rank") == 1)).select(
        "biddingZoneFrom", "month", F.col("rank").cast("int").alias("rank"), "total_mtus", "compliant_mtus",
        F.greatest(F.lit(0), needed - F.col("compliant_mtus")).cast("bigint").alias("missing_mtus"), "worst_cnec",
        F.when(limited, F.col("_n")).otherwise(F.lit(0)).cast("bigint").alias("limited_mtus"))


def disagreements(scores: DataFrame, methods=("cnec_hours", "shadow_acer", "shadow_cnec_hours"),
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """MTUs where the ACER method and another disagree on compliance, from ``all_method_scores``."""
    other = F.explode(F.array(*(F.struct(F.lit(m).alias("method"), F.col(m).alias("ratio")) for m in methods)))
    pairs = scores.select("*", other.alias("_m"))
    return pairs.where(compliance_flag("acer", threshold) != compliance_flag("_m.ratio", threshold)).select(
        "_m.method", "biddingZoneFrom", "dateTimeUtc", F.col("acer").alias("acer_ratio"),
        F.col("_m.ratio").alias("method_ratio"), F.col("acer_cnec").alias("worst_cnec"))


def reduction_impact(domain: DataFrame, threshold: float = DEFAULT_THRESHOLD, zones=DEFAULT_ZONES) -> DataFrame:
    """Per zone and stated reason, capacity withdrawn in validation and MTUs that missed the threshold by it.

    A row is reduced when ``iva``, the MW taken from its margin, is positive.
    An MTU is lost when its worst constraint misses the threshold, but none
    would have without the reductions; it counts under the reasons of its
    reduced rows below the threshold.
    """
    iva = nan_to_null("iva")
    reduced = F.when(iva > 0, iva)
    rows = study_scope(domain).select(
        trim_zone("biddingZoneFrom").alias("biddingZoneFrom"), "dateTimeUtc", "ratio", reduced.alias("_mw"),
        F.when(iva > 0, F.coalesce(trim_zone("justification"), F.lit("none stated"))).alias("reason"),
        F.when(iva > 0, margin_ratio(F.col("ram") + F.col("iva"))).otherwise(F.col("ratio")).alias("_whole"))
    valid = rows.where(F.col("biddingZoneFrom").isin(zone_list(zones)) & F.col("dateTimeUtc").isNotNull()
                       & F.col("ratio").isNotNull())
    per_reason = valid.groupBy("biddingZoneFrom", "dateTimeUtc", "reason").agg(
        F.count("_mw").alias("_rows"), F.sum("_mw").alias("_mw"), F.min("ratio").alias("_ratio"),
        F.min("_whole").alias("_whole"))
    mtu = Window.partitionBy("biddingZoneFrom", "dateTimeUtc")  # one row per reason
    missed = ~compliance_flag(F.min("_ratio").over(mtu), threshold)
    lost = missed & compliance_flag(F.min("_whole").over(mtu), threshold)
    return per_reason.withColumn("_lost", lost).where("reason is not null").groupBy("biddingZoneFrom", "reason").agg(
        F.sum("_rows").alias("reduced_rows"), F.count("*").alias("reduced_mtus"), F.sum("_mw").alias("reduced_mw"),
        F.count_if(F.col("_lost") & ~compliance_flag("_ratio", threshold)).alias("lost_mtus"))


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------


def sole_blocking_cnecs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per constraint, the MTUs it alone kept below 70%, to rank grid reinforcements."""
    return sole_blockers(C.scoped_domain(spark, data_dir))


def correction_impact_on_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACER compliance on first published and on latest data, and the MTUs that switched."""
    return correction_impact(C.load_domain(spark, data_dir))


def compliance_gap_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and month, how many more MTUs had to reach 70%, and what limited those that missed it."""
    return gap_to_target(C.acer_scores(spark, data_dir))


def method_disagreement_mtus(spark: SparkSession, data_dir: str) -> DataFrame:
    """MTUs where the ACER method and another disagree on compliance, in order, for review."""
    scores = all_method_scores(study_scope(C.load_domain(spark, data_dir)))
    return ordered(disagreements(scores), ("method", "biddingZoneFrom", "dateTimeUtc"))


def validation_reduction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity that operators withdrew during validation and the MTUs lost to it, by reason, written."""
    use_utc(spark)
    return write_table(reduction_impact(scan_domain(spark, table_path(data_dir, "flow_domain_late"))),
                       fresh_table_path(spark, "validation_reductions"))
