"""Summaries of per (zone, MTU) scores: compliance rates and MACZT bands.

Scores from any method are first collapsed to one row per (zone, MTU) and
then counted per zone (or per zone and calendar bucket).  The first step
groups on the keys the scores were produced on, so Spark reuses the existing
partitioning and adds no shuffle; the second step is a small partial
aggregation.  No step joins or collects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.columns import (
    DEFAULT_BAND_EDGES,
    DEFAULT_BAND_LABELS,
    band_index,
    nan_to_null,
    zone_list,
)
from gridmargin.operators.scope import DEFAULT_THRESHOLD, compliance_flag

# The thresholds of the sensitivity table, 0.50 to 0.90 in steps of 0.05.
SENSITIVITY_THRESHOLDS = (0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90)


def percentage(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole``; 0.0 when the part is 0."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.when(part == 0, F.lit(0.0)).otherwise(F.lit(100.0) * part / whole)


def _scored_mtus(scores: DataFrame, threshold: float, buckets: dict[str, Column],
                 zones, datetime_col: str, zone_col: str, ratio_col: str) -> DataFrame:
    """One row per (zone, MTU) with a score, flagged compliant when any of its rows is."""
    ratio = nan_to_null(ratio_col)
    valid = scores.where(
        F.col(datetime_col).isNotNull() & F.col(zone_col).isNotNull() & ratio.isNotNull()
    )
    wanted = zone_list(zones)
    if wanted is not None:
        valid = valid.where(F.col(zone_col).isin(wanted))
    if buckets:
        valid = valid.withColumns(buckets)
    # Buckets are functions of the (zone, MTU) row, so adding them to the
    # keys keeps one row per (zone, MTU) and the existing partitioning.
    return valid.groupBy(zone_col, datetime_col, *buckets.keys()).agg(
        F.bool_or(compliance_flag(ratio, threshold)).alias("_ok")
    )


def compliance_rate(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD, zones=None,
                    by: dict[str, Column] | None = None, datetime_col: str = "dateTimeUtc",
                    zone_col: str = "biddingZoneFrom", ratio_col: str = "ratio") -> DataFrame:
    """Per zone (and optional buckets): distinct scored MTUs, compliant MTUs and percentage.

    An MTU is compliant when its score reaches ``threshold`` (inclusive, raw
    double comparison).  ``by`` maps bucket names to expressions of the MTU,
    for example a calendar month.  A zone with no compliant MTU reports 0.0.
    """
    by = by or {}
    per_mtu = _scored_mtus(scores, threshold, by, zones, datetime_col, zone_col, ratio_col)
    counts = per_mtu.groupBy(zone_col, *by.keys()).agg(
        F.count("*").alias("total_mtus"), F.count_if("_ok").alias("compliant_mtus")
    )
    return counts.select(
        zone_col, *by.keys(), "total_mtus", "compliant_mtus",
        percentage("compliant_mtus", "total_mtus").alias("pct"),
    )


def threshold_sensitivity(scores: DataFrame, thresholds: Sequence[float] = SENSITIVITY_THRESHOLDS,
                          zones=None, datetime_col: str = "dateTimeUtc",
                          zone_col: str = "biddingZoneFrom", ratio_col: str = "ratio") -> DataFrame:
    """Compliance per zone for several thresholds, counted in one pass."""
    ratio = nan_to_null(ratio_col)
    valid = scores.where(
        F.col(datetime_col).isNotNull() & F.col(zone_col).isNotNull() & ratio.isNotNull()
    )
    wanted = zone_list(zones)
    if wanted is not None:
        valid = valid.where(F.col(zone_col).isin(wanted))
    names = [f"_t{i}" for i in range(len(thresholds))]
    per_mtu = valid.groupBy(zone_col, datetime_col).agg(
        *[F.bool_or(ratio >= F.lit(float(t))).alias(n) for t, n in zip(thresholds, names)]
    )
    counts = per_mtu.groupBy(zone_col).agg(
        F.count("*").alias("total_mtus"), *[F.count_if(n).alias(n) for n in names]
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(n).alias("compliant_mtus"))
        for t, n in zip(thresholds, names)
    ])).alias("_t")
    return counts.select(zone_col, "total_mtus", rows).select(
        zone_col, "_t.threshold", "total_mtus", "_t.compliant_mtus",
        percentage("_t.compliant_mtus", "total_mtus").alias("pct"),
    )


def band_distribution(scores: DataFrame, zones=("DK1", "DK2"), threshold: float = DEFAULT_THRESHOLD,
                      edges: Sequence[float] = DEFAULT_BAND_EDGES,
                      labels: Sequence[str] = DEFAULT_BAND_LABELS,
                      datetime_col: str = "dateTimeUtc", zone_col: str = "biddingZoneFrom",
                      ratio_col: str = "ratio") -> DataFrame:
    """Per zone and MACZT band: compliant and non-compliant score rows as % of the zone's MTUs.

    Bands are left-closed ``[edges[i], edges[i+1])``; a value outside every
    band (such as +inf with the default edges) has no band but still counts
    in the zone's denominator, the distinct MTUs with a score.  Every band of
    a zone present in the scores is reported, empty bands as 0.0.  The
    numerator counts score rows, so CNEC-level input can exceed 100.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per band")
    ratio = nan_to_null(ratio_col)
    valid = scores.where(
        F.col(datetime_col).isNotNull() & F.col(zone_col).isNotNull() & ratio.isNotNull()
        & F.col(zone_col).isin(zone_list(zones))
    )
    band = band_index(ratio, edges)
    ok = compliance_flag(ratio, threshold)
    n = len(labels)
    per_mtu = valid.groupBy(zone_col, datetime_col).agg(
        *[F.count_if((band == i) & ok).alias(f"_c{i}") for i in range(n)],
        *[F.count_if((band == i) & ~ok).alias(f"_u{i}") for i in range(n)],
    )
    per_zone = per_mtu.groupBy(zone_col).agg(
        F.count("*").alias("_total"),
        *[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(n)],
        *[F.sum(f"_u{i}").alias(f"_u{i}") for i in range(n)],
    )
    bands = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("band_index"), F.lit(labels[i]).alias("band"),
            F.col(f"_c{i}").alias("c"), F.col(f"_u{i}").alias("u"),
        )
        for i in range(n)
    ])).alias("_b")
    return per_zone.select(zone_col, "_total", bands).select(
        zone_col,
        F.col("_b.band_index").alias("band_index"),
        F.col("_b.band").alias("band"),
        (F.lit(100.0) * F.col("_b.c") / F.col("_total")).alias("pct_compliant"),
        (F.lit(100.0) * F.col("_b.u") / F.col("_total")).alias("pct_noncompliant"),
    )


def rollup_rates(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                 datetime_col: str = "dateTimeUtc", zone_col: str = "biddingZoneFrom") -> DataFrame:
    """Scored and compliant MTUs per (zone, month), per zone and in total, in one table.

    ``level`` is ``zone_month``, ``zone`` or ``total``; the rolled-up keys are NULL.
    """
    per_mtu = scores.groupBy(zone_col, datetime_col).agg(
        F.bool_or(compliance_flag("ratio", threshold)).alias("_ok")
    ).withColumn("month", month_of(datetime_col))
    rolled = per_mtu.rollup(zone_col, "month").agg(
        F.count("*").alias("total_mtus"),
        F.count_if("_ok").alias("compliant_mtus"),
        F.grouping_id(zone_col, "month").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("zone_month"))
        .when(F.col("_gid") == 1, F.lit("zone"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(
        level.alias("level"), zone_col, "month", "total_mtus", "compliant_mtus",
        (F.lit(100.0) * F.col("compliant_mtus") / F.col("total_mtus")).alias("pct"),
    )


def month_of(c: str = "dateTimeUtc") -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(F.to_date(F.col(c)), "month")


def day_of(c: str = "dateTimeUtc") -> Column:
    """UTC calendar date."""
    return F.to_date(F.col(c))


def ordered(df: DataFrame, keys: Sequence[str] = ("biddingZoneFrom", "dateTimeUtc")) -> DataFrame:
    """Sort a result ascending by ``keys`` with NULLs last, for presentation.

    Jobs never sort their outputs: a global sort is a range-partitioned
    shuffle, and every consumer here reads results as sets.  Apply this only
    where a reader needs the rows in order.
    """
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
