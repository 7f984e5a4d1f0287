"""Hot keys: one constraint holds a third of all rows, one MTU holds many.

The rows are made up and generated here with Spark; the results must equal a plain
brute-force computation of the same quantities.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from gridmargin.operators.methods import all_method_scores, cnec_hours_scores, worst_constraint_scores
from gridmargin.operators.reports import compliance_rate
from gridmargin.operators.scope import study_scope
from gridmargin.plans.profiles import cnec_profile, profile_rows


def skewed_domain(spark, n: int = 30000):
    """n rows over 40 MTUs and 300 names; name 'HOT' takes every third row, MTU 0 every second."""
    ids = spark.range(n).repartition(8)
    mtu = F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 40)
    name = F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(
        F.concat(F.lit("L"), (F.col("id") % 300).cast("string")))
    return ids.select(
        "id",
        (F.lit("2025-01-01 00:00:00").cast("timestamp") + F.make_dt_interval(hours=mtu)).alias("dateTimeUtc"),
        F.when(F.col("id") % 7 == 0, F.lit(" DK2")).when(F.col("id") % 2 == 0, F.lit("DK1"))
        .otherwise(F.lit("DK2")).alias("biddingZoneFrom"),
        name.alias("cnecName"),
        F.lit("DK_TSO").alias("tso"),
        F.lit("BRANCH").alias("cnecType"),
        F.lit(1000.0).alias("fmax"),
        (F.col("id") * 7919 % 1000).cast("double").alias("ram"),
        # Odd rows: a missing aac every 101st row.
        F.when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.lit(0.0)).cast("double").alias("aac"),
        F.when(F.col("id") % 5 == 0, F.lit(3.0)).otherwise(F.lit(0.0)).alias("shadowPrice"),
        (F.col("id") % 4 != 0).alias("nonRedundant"),
    )


def test_worst_constraint_with_hot_keys(spark):
    scoped = study_scope(skewed_domain(spark))
    rows = [r for r in scoped.collect() if r.ratio is not None]
    best = {}
    for r in rows:
        key = (r.biddingZoneFrom.strip(), r.dateTimeUtc)
        cand = (r.ratio, r.id, r.cnecName)
        if key not in best or cand < best[key]:
            best[key] = cand
    got = {(r.biddingZoneFrom, r.dateTimeUtc): (r.ratio, r.worst_cnec)
           for r in worst_constraint_scores(scoped, zones=["DK1", "DK2"]).collect()}
    assert got == {k: (v[0], v[2]) for k, v in best.items()}


def test_constraint_hours_and_rates_with_hot_keys(spark):
    scoped = study_scope(skewed_domain(spark))
    rows = [r for r in scoped.collect() if r.ratio is not None and r.biddingZoneFrom in ("DK1", "DK2")]
    names, bad = {}, {}
    for r in rows:
        key = (r.biddingZoneFrom, r.dateTimeUtc)
        names.setdefault(key, set()).add(r.cnecName)
        bad[key] = bad.get(key, 0) + (0 if r.ratio >= 0.7 else 1)
    want = {k: (len(names[k]) - bad[k]) / len(names[k]) for k in names}
    got = {(r.biddingZoneFrom, r.dateTimeUtc): r.ratio for r in cnec_hours_scores(scoped).collect()}
    assert got == want
    rate = {r.biddingZoneFrom: (r.total_mtus, r.compliant_mtus)
            for r in compliance_rate(cnec_hours_scores(scoped)).collect()}
    for zone in ("DK1", "DK2"):
        keys = [k for k in want if k[0] == zone]
        assert rate[zone] == (len(keys), sum(want[k] >= 0.7 for k in keys))


def test_fused_methods_match_single_methods_with_hot_keys(spark):
    scoped = study_scope(skewed_domain(spark))
    fused = {(r.biddingZoneFrom, r.dateTimeUtc): r for r in all_method_scores(scoped).collect()}
    acer = {(r.biddingZoneFrom, r.dateTimeUtc): r.ratio
            for r in worst_constraint_scores(scoped, zones=["DK1", "DK2"]).collect()}
    hours = {(r.biddingZoneFrom, r.dateTimeUtc): r.ratio for r in cnec_hours_scores(scoped).collect()}
    assert {k: v.acer for k, v in fused.items() if v.acer is not None} == acer
    assert {k: v.cnec_hours for k, v in fused.items() if v.cnec_hours is not None} == hours


def test_profile_of_the_hot_constraint(spark):
    rows = profile_rows(skewed_domain(spark))
    hot = {r.biddingZoneFrom: r for r in cnec_profile(rows).where(F.col("cnecName") == "HOT").collect()}
    plain = rows.where((F.col("cnecName") == "HOT") & F.col("ratio").isNotNull()).collect()
    for zone, r in hot.items():
        mine = [x for x in plain if x.biddingZoneFrom == zone]
        assert r.rows == len(mine)
        assert r.mtus == len({x.dateTimeUtc for x in mine})
        assert r.min_ratio == min(x.ratio for x in mine)
