"""Constraint and period profiles built on the MTU scores.

These reports explain the compliance figures: which constraints limit the
market, how often and how badly, when in the day or year, and where the
published data have holes.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmargin.functions.columns import nan_to_null, trim_zone
from gridmargin.operators.methods import all_method_scores
from gridmargin.operators.reports import day_of, month_of, percentage
from gridmargin.operators.scope import DEFAULT_THRESHOLD, DEFAULT_ZONES, compliance_flag, study_scope
from gridmargin.plans import compliance as C
from gridmargin.plans import prices as P
from gridmargin.session import fresh_table_path
from gridmargin.sources.files import write_table

# The instant the market time unit changed from one hour to a quarter hour.
QUARTER_HOUR_FROM = datetime(2025, 10, 1, tzinfo=timezone.utc)

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

WORST_CNEC_FREQUENCY_SQL = f"""
SELECT biddingZoneFrom, worst_cnec, count(*) AS worst_mtus,
  count(*) FILTER (WHERE ratio < 0.7) AS noncompliant_mtus, min(ratio) AS min_ratio
FROM ({C.ACER_DK_SCORES_SQL}) s GROUP BY ALL
"""

TOP_LIMITING_CNECS_SQL = f"""
SELECT biddingZoneFrom, rank, worst_cnec, noncompliant_mtus FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY biddingZoneFrom
                                    ORDER BY noncompliant_mtus DESC, worst_cnec) AS INTEGER) AS rank
  FROM ({WORST_CNEC_FREQUENCY_SQL}) f WHERE noncompliant_mtus > 0
) r WHERE rank <= 10
"""

_PROFILE_ROWS_SQL = f"""
SELECT *, {C.ZONE_TRIM_SQL.format(c='biddingZoneFrom')} AS zone FROM ({C.STUDY_SCOPE_SQL}) s
"""

CNEC_COMPLIANCE_PROFILE_SQL = f"""
SELECT zone AS biddingZoneFrom, cnecName, count(*) AS rows, count(DISTINCT dateTimeUtc) AS mtus,
  count(*) FILTER (WHERE ratio >= 0.7) AS compliant_rows, min(ratio) AS min_ratio,
  avg(ratio) FILTER (WHERE isfinite(ratio)) AS mean_ratio
FROM ({_PROFILE_ROWS_SQL}) p
WHERE dateTimeUtc IS NOT NULL AND zone IS NOT NULL AND cnecName IS NOT NULL AND ratio IS NOT NULL
GROUP BY ALL
"""

BINDING_CONSTRAINT_SUMMARY_SQL = f"""
SELECT zone AS biddingZoneFrom, cnecName, count(DISTINCT dateTimeUtc) AS binding_mtus, count(*) AS binding_rows,
  sum(shadowPrice) AS shadow_sum, max(shadowPrice) AS shadow_max
FROM ({_PROFILE_ROWS_SQL}) p
WHERE dateTimeUtc IS NOT NULL AND zone IS NOT NULL AND cnecName IS NOT NULL
  AND shadowPrice > 0 AND NOT isnan(shadowPrice)
GROUP BY ALL
"""

CAPACITY_SHORTFALL_SQL = f"""
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, dateTimeUtc ORDER BY ratio, id, cnecName) AS rn
    FROM ({_PROFILE_ROWS_SQL}) p
    WHERE dateTimeUtc IS NOT NULL AND zone IN ('DK1', 'DK2') AND cnecName IS NOT NULL AND ratio IS NOT NULL
  ) x WHERE rn = 1
), s AS (
  SELECT zone, CAST(date_trunc('month', dateTimeUtc AT TIME ZONE 'UTC') AS DATE) AS month,
    CASE WHEN 0.7 * fmax - (ram + aac) > 0 THEN 0.7 * fmax - (ram + aac) ELSE 0.0 END AS shortfall
  FROM w
)
SELECT zone AS biddingZoneFrom, month, count(*) AS mtus, count(*) FILTER (WHERE shortfall > 0) AS short_mtus,
  sum(shortfall) AS shortfall_mw, max(shortfall) AS max_shortfall_mw
FROM s GROUP BY ALL
"""

NONCOMPLIANCE_EPISODES_SQL = f"""
WITH s AS (
  SELECT biddingZoneFrom, dateTimeUtc, ratio, ratio >= 0.7 AS ok FROM ({C.ACER_DK_SCORES_SQL}) a
), g AS (
  SELECT *, max(CASE WHEN ok THEN dateTimeUtc END) OVER (
    PARTITION BY biddingZoneFrom ORDER BY dateTimeUtc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ok
  FROM s
)
SELECT biddingZoneFrom, min(dateTimeUtc) AS start_mtu, max(dateTimeUtc) AS end_mtu, count(*) AS mtus,
  min(ratio) AS min_ratio
FROM g WHERE NOT ok GROUP BY biddingZoneFrom, prev_ok
"""

MTU_COVERAGE_GAPS_SQL = f"""
WITH b AS (SELECT min(dateTimeUtc) AS lo, max(dateTimeUtc) AS hi FROM flow_domain),
grid AS (
  SELECT unnest(generate_series(lo, least(hi, TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 1 MICROSECOND),
                                INTERVAL 1 HOUR)) AS mtu FROM b
  UNION ALL
  SELECT unnest(generate_series(greatest(lo, TIMESTAMPTZ '2025-10-01 00:00:00+00'), hi, INTERVAL 15 MINUTE)) FROM b
), z(biddingZoneFrom) AS (VALUES ('DK1'), ('DK2'))
SELECT z.biddingZoneFrom, g.mtu FROM grid g, z
WHERE NOT EXISTS (
  SELECT 1 FROM ({C.ACER_DK_SCORES_SQL}) s WHERE s.biddingZoneFrom = z.biddingZoneFrom AND s.dateTimeUtc = g.mtu
)
"""

RATIO_PERCENTILES_EXACT_SQL = f"""
WITH s AS (
  SELECT biddingZoneFrom, CAST(date_trunc('month', dateTimeUtc AT TIME ZONE 'UTC') AS DATE) AS month, ratio,
    row_number() OVER (PARTITION BY biddingZoneFrom, CAST(date_trunc('month', dateTimeUtc AT TIME ZONE 'UTC') AS DATE)
                       ORDER BY ratio) AS rn,
    count(*) OVER (PARTITION BY biddingZoneFrom, CAST(date_trunc('month', dateTimeUtc AT TIME ZONE 'UTC') AS DATE)) AS n
  FROM ({C.ACER_DK_SCORES_SQL}) a
), q(q) AS (VALUES (0.25::DOUBLE), (0.5::DOUBLE), (0.75::DOUBLE))
SELECT biddingZoneFrom, month, q, ratio AS value, n FROM s, q WHERE rn = CAST(ceil(q * n) AS BIGINT)
"""

BORDER_COMPLIANCE_RATE_SQL = f"""
WITH r AS (
  SELECT dateTimeUtc, zone AS biddingZoneFrom,
    COALESCE({C.ZONE_TRIM_SQL.format(c='biddingZoneTo')}, 'internal') AS border_to, ratio
  FROM (SELECT *, {C.ZONE_TRIM_SQL.format(c='biddingZoneFrom')} AS zone FROM ({C.SCOPED_DOMAIN_SQL}) s) p
  WHERE dateTimeUtc IS NOT NULL AND zone IN ('DK1', 'DK2') AND cnecName IS NOT NULL AND ratio IS NOT NULL
), m AS (
  SELECT biddingZoneFrom, border_to, dateTimeUtc, min(ratio) >= 0.7 AS ok FROM r GROUP BY ALL
)
SELECT biddingZoneFrom, border_to, count(*) AS total_mtus, count(*) FILTER (WHERE ok) AS compliant_mtus,
  CASE WHEN count(*) FILTER (WHERE ok) = 0 THEN 0.0
       ELSE 100.0 * count(*) FILTER (WHERE ok) / count(*) END AS pct
FROM m GROUP BY ALL
"""

CONTINGENCY_LIMITING_FREQUENCY_SQL = f"""
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, dateTimeUtc ORDER BY ratio, id, cnecName) AS rn
    FROM (SELECT *, {C.ZONE_TRIM_SQL.format(c='biddingZoneFrom')} AS zone FROM ({C.SCOPED_DOMAIN_SQL}) s) p
    WHERE dateTimeUtc IS NOT NULL AND zone IN ('DK1', 'DK2') AND cnecName IS NOT NULL AND ratio IS NOT NULL
  ) x WHERE rn = 1
)
SELECT zone AS biddingZoneFrom, contName, count(*) AS worst_mtus,
  count(*) FILTER (WHERE ratio < 0.7) AS noncompliant_mtus, min(ratio) AS min_ratio
FROM w GROUP BY ALL
"""

METHOD_MTU_SCORES_SQL = f"""
WITH a AS ({C.ACER_DK_SCORES_SQL}), ch AS ({C.CNEC_HOURS_MTU_SCORES_SQL}),
mw AS ({C.MARKET_WEIGHTED_MTU_SCORES_SQL}), sa AS ({C.SHADOW_ACER_MTU_SCORES_SQL}),
sch AS ({C.SHADOW_CNEC_HOURS_MTU_SCORES_SQL}), pc AS ({P.PRICE_CONVERGENCE_SCORES_SQL}),
k AS (
  SELECT biddingZoneFrom, dateTimeUtc FROM a UNION SELECT biddingZoneFrom, dateTimeUtc FROM ch
  UNION SELECT biddingZoneFrom, dateTimeUtc FROM mw UNION SELECT biddingZoneFrom, dateTimeUtc FROM sa
  UNION SELECT biddingZoneFrom, dateTimeUtc FROM sch
)
SELECT k.biddingZoneFrom, k.dateTimeUtc, a.ratio AS acer, a.worst_cnec AS acer_cnec, ch.ratio AS cnec_hours,
  mw.ratio AS market_weighted, sa.ratio AS shadow_acer, sa.worst_cnec AS shadow_acer_cnec,
  sch.ratio AS shadow_cnec_hours, pc.ratio AS price_convergence
FROM k LEFT JOIN a USING (biddingZoneFrom, dateTimeUtc) LEFT JOIN ch USING (biddingZoneFrom, dateTimeUtc)
LEFT JOIN mw USING (biddingZoneFrom, dateTimeUtc) LEFT JOIN sa USING (biddingZoneFrom, dateTimeUtc)
LEFT JOIN sch USING (biddingZoneFrom, dateTimeUtc) LEFT JOIN pc USING (biddingZoneFrom, dateTimeUtc)
"""

METHOD_COMPARISON_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS method, biddingZoneFrom, total_mtus, compliant_mtus, pct FROM ({sql}) x{i}"
    for i, (name, sql) in enumerate([
        ("acer", C.ACER_COMPLIANCE_RATE_SQL),
        ("cnec_hours", C.CNEC_HOURS_COMPLIANCE_RATE_SQL),
        ("market_weighted", C.MARKET_WEIGHTED_COMPLIANCE_RATE_SQL),
        ("shadow_acer", C.SHADOW_ACER_COMPLIANCE_RATE_SQL),
        ("shadow_cnec_hours", C.SHADOW_CNEC_HOURS_COMPLIANCE_RATE_SQL),
        ("price_convergence", P.PRICE_CONVERGENCE_COMPLIANCE_RATE_SQL),
    ])
)

# ---------------------------------------------------------------------------
# Operators.
# ---------------------------------------------------------------------------


def worst_cnec_frequency_of(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per zone and worst constraint: MTUs it limited, those non-compliant, its lowest ratio."""
    return scores.groupBy("biddingZoneFrom", "worst_cnec").agg(
        F.count("*").alias("worst_mtus"),
        F.count_if(F.col("ratio") < F.lit(threshold)).alias("noncompliant_mtus"),
        F.min("ratio").alias("min_ratio"),
    )


def top_limiting(frequency: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` constraints per zone with the most non-compliant MTUs (ties by name).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per zone in each
    map task before the shuffle, so a zone with many names never lands whole
    in one task.
    """
    w = Window.partitionBy("biddingZoneFrom").orderBy(
        F.col("noncompliant_mtus").desc(), F.col("worst_cnec").asc()
    )
    ranked = frequency.where(F.col("noncompliant_mtus") > 0).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= k).select(
        "biddingZoneFrom", F.col("rank").cast("int").alias("rank"), "worst_cnec", "noncompliant_mtus"
    )


def profile_rows(domain: DataFrame) -> DataFrame:
    """In-scope rows with the trimmed zone, missing MTU, zone or name dropped."""
    rows = study_scope(domain).withColumn("biddingZoneFrom", trim_zone("biddingZoneFrom"))
    return rows.where(
        F.col("dateTimeUtc").isNotNull() & F.col("biddingZoneFrom").isNotNull()
        & F.col("cnecName").isNotNull()
    )


def cnec_profile(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per zone and constraint: rows, MTUs, compliant rows, lowest and mean finite ratio."""
    ratio = F.col("ratio")
    finite = F.when(~ratio.isin(float("inf"), float("-inf")), ratio)
    return rows.where(ratio.isNotNull()).groupBy("biddingZoneFrom", "cnecName").agg(
        F.count("*").alias("rows"),
        F.count_distinct("dateTimeUtc").alias("mtus"),
        F.count_if(ratio >= F.lit(threshold)).alias("compliant_rows"),
        F.min(ratio).alias("min_ratio"),
        F.avg(finite).alias("mean_ratio"),
    )


def binding_summary(rows: DataFrame) -> DataFrame:
    """Per zone and constraint: MTUs and rows in which it bound, and its positive shadow prices."""
    price = nan_to_null("shadowPrice")
    binding = rows.where(price > 0).withColumn("shadowPrice", price)
    return binding.groupBy("biddingZoneFrom", "cnecName").agg(
        F.count_distinct("dateTimeUtc").alias("binding_mtus"),
        F.count("*").alias("binding_rows"),
        F.sum("shadowPrice").alias("shadow_sum"),
        F.max("shadowPrice").alias("shadow_max"),
    )


def shortfall_by_month(scores_with_capacity: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """MW the worst constraints lacked to reach ``threshold`` of fmax, per zone and month."""
    gap = F.lit(threshold) * F.col("fmax") - (F.col("ram") + F.col("aac"))
    shortfall = F.when(gap > 0, gap).otherwise(F.lit(0.0))
    return scores_with_capacity.withColumn("_s", shortfall).groupBy(
        "biddingZoneFrom", month_of().alias("month")
    ).agg(
        F.count("*").alias("mtus"),
        F.count_if(F.col("_s") > 0).alias("short_mtus"),
        F.sum("_s").alias("shortfall_mw"),
        F.max("_s").alias("max_shortfall_mw"),
    )


def episodes(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive non-compliant scored MTUs per zone.

    A run is identified by the last compliant MTU before it.  That MTU is
    found in two levels so no task holds a zone's whole history: within each
    UTC day by a window over the day's MTUs, and across days by a window over
    one summary row per (zone, day) carrying the day's last compliant MTU.
    """
    s = scores.select("biddingZoneFrom", "dateTimeUtc", "ratio").withColumns({
        "_ok": F.col("ratio") >= F.lit(threshold),
        "_day": day_of(),
    })
    in_day = Window.partitionBy("biddingZoneFrom", "_day").orderBy("dateTimeUtc").rowsBetween(
        Window.unboundedPreceding, -1
    )
    s = s.withColumn("_prev_in_day", F.max(F.when(F.col("_ok"), F.col("dateTimeUtc"))).over(in_day))
    days = s.groupBy("biddingZoneFrom", "_day").agg(
        F.max(F.when(F.col("_ok"), F.col("dateTimeUtc"))).alias("_last_ok")
    )
    earlier = Window.partitionBy("biddingZoneFrom").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = days.withColumn("_carry", F.max("_last_ok").over(earlier)).drop("_last_ok")
    bad = s.where(~F.col("_ok")).join(days, ["biddingZoneFrom", "_day"])
    bad = bad.withColumn("_episode", F.coalesce("_prev_in_day", "_carry"))
    return bad.groupBy("biddingZoneFrom", "_episode").agg(
        F.min("dateTimeUtc").alias("start_mtu"),
        F.max("dateTimeUtc").alias("end_mtu"),
        F.count("*").alias("mtus"),
        F.min("ratio").alias("min_ratio"),
    ).drop("_episode")


def mtu_grid(spark: SparkSession, first_us: int, last_us: int,
             switch: datetime = QUARTER_HOUR_FROM) -> DataFrame:
    """Every expected MTU between two instants (epoch microseconds, inclusive).

    Hourly before ``switch`` and every quarter hour from it.  Generated with
    ``spark.range`` so the grid is built in parallel.
    """
    switch_us = int(switch.timestamp()) * 1_000_000
    hour_us, quarter_us = 3_600_000_000, 900_000_000
    parts = []
    if first_us < switch_us:
        end = min(last_us, switch_us - 1)
        parts.append((first_us, (end - first_us) // hour_us + 1, hour_us))
    start_q = max(first_us, switch_us)
    if start_q <= last_us:
        parts.append((start_q, (last_us - start_q) // quarter_us + 1, quarter_us))
    frames = [
        spark.range(n).select(
            F.timestamp_micros(F.lit(start) + F.col("id") * F.lit(step)).alias("mtu")
        )
        for start, n, step in parts
    ]
    return reduce(DataFrame.unionByName, frames)


def coverage_gaps(spark: SparkSession, domain: DataFrame, scores: DataFrame,
                  zones=DEFAULT_ZONES) -> DataFrame:
    """Grid MTUs without a score, per zone."""
    bounds = domain.agg(
        F.unix_micros(F.min("dateTimeUtc")).alias("lo"), F.unix_micros(F.max("dateTimeUtc")).alias("hi")
    ).first()
    if bounds.lo is None:
        return spark.createDataFrame([], "biddingZoneFrom string, mtu timestamp")
    grid = mtu_grid(spark, bounds.lo, bounds.hi).select(
        F.explode(F.array(*[F.lit(z) for z in zones])).alias("biddingZoneFrom"), "mtu"
    )
    have = scores.select("biddingZoneFrom", F.col("dateTimeUtc").alias("mtu"))
    return grid.join(have, ["biddingZoneFrom", "mtu"], "left_anti")


def exact_quartiles(scores: DataFrame, quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per zone and month, the smallest ratio whose cumulative share reaches each quantile.

    A (zone, month) group holds at most one month of MTUs, so ranking it in
    one task is bounded.
    """
    keys = ["biddingZoneFrom", "month"]
    s = scores.withColumn("month", month_of())
    w = Window.partitionBy(*keys).orderBy("ratio")
    ranked = s.withColumns({
        "_rn": F.row_number().over(w),
        "n": F.count("*").over(Window.partitionBy(*keys)),
    })
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    hits = ranked.withColumn(
        "q", F.explode(F.filter(qs, lambda q: F.ceil(q * F.col("n")) == F.col("_rn")))
    )
    return hits.select(*keys, "q", F.col("ratio").alias("value"), "n")


def approx_quantiles(scores: DataFrame, quantiles=(0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the score ratio per zone from a mergeable sketch.

    ``percentile_approx`` aggregates map-side into bounded sketches, so even a
    zone holding most rows is summarised without sorting it in one task.
    """
    qs = [float(q) for q in quantiles]
    agg = scores.groupBy("biddingZoneFrom").agg(
        F.percentile_approx("ratio", qs, accuracy).alias("_v"), F.count("*").alias("n")
    )
    return agg.select(
        "biddingZoneFrom",
        F.posexplode("_v").alias("_i", "value"), "n",
    ).select(
        "biddingZoneFrom",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        "value", "n",
    )


def approx_distinct(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct constraint names per zone and UTC day (HyperLogLog++)."""
    return rows.groupBy("biddingZoneFrom", day_of().alias("day")).agg(
        F.approx_count_distinct("cnecName", rsd).alias("approx_cnecs")
    )


def heavy_hitters(scores: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Worst constraints limiting at least ``min_share`` of a zone's MTUs, with their share.

    Counting (zone, name) pairs combines map-side into one small row per pair
    and task, so the shares are computed exactly at no more cost than a
    sketch; the estimate is therefore the exact share.
    """
    per_name = scores.groupBy("biddingZoneFrom", "worst_cnec").agg(F.count("*").alias("_k"))
    zone = Window.partitionBy("biddingZoneFrom")  # one row per constraint name
    shares = per_name.withColumn("est_share", F.col("_k") / F.sum("_k").over(zone))
    return shares.where(F.col("est_share") >= F.lit(min_share)).select(
        "biddingZoneFrom", "worst_cnec", "est_share"
    )


def border_compliance(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """ACER compliance per zone and neighbouring zone (border) of the constraints.

    Each (zone, border, MTU) is scored by its lowest ratio; internal lines
    (no neighbouring zone) form the border ``internal``.  Both steps are
    grouped aggregations with map-side partial aggregation.
    """
    border = F.coalesce(trim_zone("biddingZoneTo"), F.lit("internal"))
    per_mtu = rows.where(F.col("ratio").isNotNull()).groupBy(
        "biddingZoneFrom", border.alias("border_to"), "dateTimeUtc"
    ).agg((F.min("ratio") >= F.lit(threshold)).alias("_ok"))
    counts = per_mtu.groupBy("biddingZoneFrom", "border_to").agg(
        F.count("*").alias("total_mtus"), F.count_if("_ok").alias("compliant_mtus")
    )
    return counts.select(
        "biddingZoneFrom", "border_to", "total_mtus", "compliant_mtus",
        percentage("compliant_mtus", "total_mtus").alias("pct"),
    )


def contingency_frequency(scores_with_contingency: DataFrame,
                          threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per zone and contingency: MTUs in which it produced the worst constraint."""
    return scores_with_contingency.groupBy("biddingZoneFrom", "contName").agg(
        F.count("*").alias("worst_mtus"),
        F.count_if(F.col("ratio") < F.lit(threshold)).alias("noncompliant_mtus"),
        F.min("ratio").alias("min_ratio"),
    )


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------


def worst_cnec_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each constraint was its zone's worst, and how often that MTU missed 70%."""
    return worst_cnec_frequency_of(C.acer_scores(spark, data_dir))


def top_limiting_cnecs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten constraints per zone that most often made an MTU miss the target."""
    return top_limiting(worst_cnec_frequency_of(C.acer_scores(spark, data_dir)))


def cnec_compliance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per constraint, how often its own ratio met 70% and how low it went."""
    return cnec_profile(profile_rows(C.load_domain(spark, data_dir)))


def binding_constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per constraint, how often it bound the market and the shadow prices it carried."""
    return binding_summary(profile_rows(C.load_domain(spark, data_dir)))


def capacity_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """MW the worst constraints lacked to reach 70% of fmax, per zone and month."""
    scores = C.acer_scores(spark, data_dir, carry=("fmax", "ram", "aac"))
    return shortfall_by_month(scores)


def noncompliance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive non-compliant MTUs per zone.

    The scores are needed twice, so they are written first and the domain is
    scanned once.
    """
    scores = C.acer_scores(spark, data_dir).select("biddingZoneFrom", "dateTimeUtc", "ratio")
    return episodes(write_table(scores, fresh_table_path(spark, "acer_scores")))


def mtu_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """MTUs of the period for which DK1 or DK2 has no scorable constraint."""
    domain = C.load_domain(spark, data_dir)
    return coverage_gaps(spark, domain, C.acer_scores(spark, data_dir))


def ratio_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the worst-constraint ratio per zone and month."""
    return exact_quartiles(C.acer_scores(spark, data_dir))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the worst ratio per zone."""
    return approx_quantiles(C.acer_scores(spark, data_dir))


def approx_distinct_cnecs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct constraints per zone and day."""
    return approx_distinct(profile_rows(C.load_domain(spark, data_dir)))


def approx_limiting_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraints that were the worst in at least 5% of a zone's MTUs."""
    return heavy_hitters(C.acer_scores(spark, data_dir))


def border_compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACER compliance of DK1 and DK2 per border (neighbouring zone of the constraints)."""
    rows = profile_rows(C.load_domain(spark, data_dir)).where(
        F.col("biddingZoneFrom").isin(list(DEFAULT_ZONES))
    )
    return border_compliance(rows)


def contingency_limiting_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each contingency produced its zone's worst constraint, and missed 70%."""
    scores = C.acer_scores(spark, data_dir, carry=("contName",))
    return contingency_frequency(scores)


def method_rates(scores: DataFrame, converged: DataFrame,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per method and zone: scored MTUs, compliant MTUs and percentage, from ``all_method_scores``.

    The price-convergence method is the non-redundant worst constraint at
    (zone, MTU) pairs that did not converge, so its exclusion is an anti-join
    on the small score table rather than on constraint rows.  All six rates
    come from one aggregation.
    """
    keys = converged.select(F.col("assessed_zone").alias("biddingZoneFrom"),
                            F.col("mtu").alias("dateTimeUtc"), F.lit(True).alias("_conv"))
    flagged = scores.join(keys, ["biddingZoneFrom", "dateTimeUtc"], "left").withColumn(
        "price_convergence",
        F.when(F.col("_conv").isNull(), F.col("non_redundant_acer")),
    )
    methods = ["acer", "cnec_hours", "market_weighted", "shadow_acer", "shadow_cnec_hours",
               "price_convergence"]
    counts = flagged.groupBy("biddingZoneFrom").agg(*[
        agg for m in methods for agg in (
            F.count(m).alias(f"{m}__total"),
            F.count_if(compliance_flag(m, threshold)).alias(f"{m}__ok"),
        )
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(f"{m}__total").alias("total_mtus"),
                 F.col(f"{m}__ok").alias("compliant_mtus"))
        for m in methods
    ])).alias("_m")
    out = counts.select("biddingZoneFrom", rows).where(F.col("_m.total_mtus") > 0)
    return out.select(
        "_m.method", "biddingZoneFrom", "_m.total_mtus", "_m.compliant_mtus",
        percentage("_m.compliant_mtus", "_m.total_mtus").alias("pct"),
    )


def method_mtu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every method's score of DK1 and DK2 side by side, one row per zone and MTU."""
    scores = all_method_scores(study_scope(C.load_domain(spark, data_dir)))
    conv = P.converged(spark, data_dir).select(
        F.col("assessed_zone").alias("biddingZoneFrom"), F.col("mtu").alias("dateTimeUtc"),
        F.lit(True).alias("_conv"),
    )
    scored = scores.where(
        F.coalesce("acer", "cnec_hours", "market_weighted", "shadow_acer", "shadow_cnec_hours").isNotNull()
    )
    return scored.join(conv, ["biddingZoneFrom", "dateTimeUtc"], "left").select(
        "biddingZoneFrom", "dateTimeUtc", "acer", "acer_cnec", "cnec_hours", "market_weighted",
        "shadow_acer", "shadow_acer_cnec", "shadow_cnec_hours",
        F.when(F.col("_conv").isNull(), F.col("non_redundant_acer")).alias("price_convergence"),
    )


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance percentage of every method side by side, per zone, written as one table.

    The domain is scanned once: all methods are scored in one pass
    (``all_method_scores``) and counted in one aggregation.
    """
    scores = all_method_scores(study_scope(C.load_domain(spark, data_dir)))
    table = method_rates(scores, P.converged(spark, data_dir))
    return write_table(table, fresh_table_path(spark, "method_comparison"))
