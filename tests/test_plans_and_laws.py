"""Physical plan checks, approximate results within bounds, model quality and laws."""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from gridmargin.operators.methods import worst_constraint_scores
from gridmargin.operators.reports import band_distribution, compliance_rate, threshold_sensitivity
from gridmargin.operators.scope import study_scope
from gridmargin.plans import causes as K
from gridmargin.plans import compliance as C
from gridmargin.plans import model as M
from gridmargin.plans import prices as P
from gridmargin.plans import profiles as R

from .conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(spark):
    return data_dir("sf0.01")


def test_scope_filter_and_pruning_reach_the_scan(spark, sf):
    plan = plan_of(C.acer_scores(spark, sf))
    assert "EqualTo(tso,DK_TSO)" in plan and "EqualTo(cnecType,BRANCH)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "ptdf_DK1" not in read_schema and "publicationTimeUtc" not in read_schema


def test_worst_constraint_aggregates_before_the_shuffle(spark, sf):
    plan = plan_of(C.acer_scores(spark, sf))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_top_k_is_limited_per_task(spark, sf):
    assert "WindowGroupLimit" in plan_of(R.top_limiting_cnecs(spark, sf))


def test_approx_distinct_within_bounds(spark, sf):
    approx = R.approx_distinct_cnecs(spark, sf)
    rows = R.profile_rows(C.load_domain(spark, sf))
    exact = rows.groupBy("biddingZoneFrom", F.to_date("dateTimeUtc").alias("day")).agg(
        F.count_distinct("cnecName").alias("exact")
    )
    joined = approx.join(exact, ["biddingZoneFrom", "day"]).collect()
    assert len(joined) == exact.count() == approx.count()
    close = sum(abs(r.approx_cnecs - r.exact) <= 0.05 * r.exact for r in joined)
    assert close >= 0.95 * len(joined)
    assert all(r.approx_cnecs > 0 for r in joined)


def test_heavy_hitters_within_bounds(spark, sf):
    scores = C.acer_scores(spark, sf)
    total = scores.groupBy("biddingZoneFrom").agg(F.count("*").alias("n"))
    exact = {(r.biddingZoneFrom, r.worst_cnec): r.k / r.n for r in
             scores.groupBy("biddingZoneFrom", "worst_cnec").agg(F.count("*").alias("k"))
             .join(total, "biddingZoneFrom").collect()}
    got = {(r.biddingZoneFrom, r.worst_cnec): r.est_share
           for r in R.approx_limiting_heavy_hitters(spark, sf).collect()}
    for key, share in exact.items():
        if share >= 0.05:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.04 and abs(est - exact[key]) <= 0.01


def test_approx_quantiles_within_rank_band(spark, sf):
    scores = C.acer_scores(spark, sf)
    values = {}
    for r in scores.collect():
        values.setdefault(r.biddingZoneFrom, []).append(r.ratio)
    for r in R.approx_ratio_quantiles(spark, sf).collect():
        ordered = sorted(values[r.biddingZoneFrom])
        n = len(ordered)
        assert r.n == n and r.value in ordered
        lo, hi = math.floor(r.q * n - 0.01 * n), math.ceil(r.q * n + 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.value]
        assert any(lo <= k <= hi for k in ranks)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_binding_model_quality(spark, folder):
    sf = data_dir(folder)
    scored = M.binding_risk_model(spark, sf)
    labels = M.labelled_rows(C.load_domain(spark, sf)).select("id", "label")
    joined = scored.join(labels, "id")
    assert scored.count() == scored.select("id").distinct().count()
    assert joined.where((F.col("p_binding") < 0) | (F.col("p_binding") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_binding", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def test_threshold_law_and_repeats(spark, sf):
    scoped = study_scope(C.load_domain(spark, sf))
    scores = worst_constraint_scores(scoped, zones=["DK1", "DK2"])
    table = sorted((r.biddingZoneFrom, r.threshold, r.compliant_mtus)
                   for r in threshold_sensitivity(scores).collect())
    for a, b in zip(table, table[1:]):
        if a[0] == b[0]:
            assert b[2] <= a[2]
    doubled = worst_constraint_scores(scoped.unionByName(scoped), zones=["DK1", "DK2"])
    assert sorted(compliance_rate(doubled).collect()) == sorted(compliance_rate(scores).collect())


def test_worst_ratio_is_group_minimum_and_survives_repartition(spark, sf):
    scoped = study_scope(C.load_domain(spark, sf)).withColumn(
        "biddingZoneFrom", F.regexp_replace("biddingZoneFrom", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    ).where("biddingZoneFrom IN ('DK1', 'DK2') AND ratio IS NOT NULL AND cnecName IS NOT NULL "
            "AND dateTimeUtc IS NOT NULL")
    minimum = {(r.biddingZoneFrom, r.dateTimeUtc): r.m for r in
               scoped.groupBy("biddingZoneFrom", "dateTimeUtc").agg(F.min("ratio").alias("m")).collect()}
    scores = worst_constraint_scores(scoped.repartition(7), zones=["DK1", "DK2"])
    got = {(r.biddingZoneFrom, r.dateTimeUtc): r.ratio for r in scores.collect()}
    assert got == minimum


def test_bands_sum_to_hundred_for_finite_scores(spark, sf):
    bands = band_distribution(C.acer_scores(spark, sf)).groupBy("biddingZoneFrom").agg(
        F.sum(F.col("pct_compliant") + F.col("pct_noncompliant")).alias("s")
    ).collect()
    assert all(r.s == pytest.approx(100.0) for r in bands)


def test_convergence_only_removes_rows(spark, sf):
    before = C.non_redundant_rows(spark, sf).count()
    after = P.price_convergence_filtered_rows(spark, sf).count()
    assert after <= before


def plan_tree(df) -> str:
    """The operator tree of the formatted plan, without the per-node details."""
    return plan_of(df).split("\n\n")[0]


def test_reports_reuse_the_score_partitioning(spark, sf):
    # One exchange groups rows by (zone, MTU) for the scores; the report adds only the per-zone one.
    assert plan_tree(compliance_rate(C.acer_scores(spark, sf))).count("Exchange") == 2
    assert plan_tree(band_distribution(C.acer_scores(spark, sf))).count("Exchange") == 2


def test_converged_mtus_are_broadcast_into_the_row_filter(spark, sf):
    tree = plan_tree(P.price_convergence_filtered_rows(spark, sf))
    assert "BroadcastHashJoin LeftAnti" in tree


@pytest.mark.parametrize("job", [R.approx_limiting_heavy_hitters, K.sole_blocking_cnecs, K.compliance_gap_to_target,
                                 K.correction_impact_on_compliance, K.method_disagreement_mtus, M.binding_risk_model,
                                 R.noncompliance_episodes])
def test_domain_is_scanned_at_most_once(spark, sf, job):
    plan = plan_of(job(spark, sf))
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "flow_domain.parquet" in line]
    assert len(scans) <= 1  # none where the scores were written first
    if job is M.binding_risk_model:
        assert "Join" not in plan
