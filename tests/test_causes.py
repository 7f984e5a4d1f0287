"""Why MTUs miss the target: hand-worked cases and laws on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridmargin.operators.methods import all_method_scores, worst_constraint_scores
from gridmargin.operators.reports import compliance_rate
from gridmargin.operators.scope import study_scope
from gridmargin.plans.causes import correction_impact, disagreements, gap_to_target, sole_blockers

DOMAIN = ("id long, publicationTimeUtc string, dateTimeUtc string, biddingZoneFrom string, cnecName string, "
          "contName string, ram double, shadowPrice double")


def domain(spark, rows):
    df = spark.createDataFrame(rows, DOMAIN)
    times = {c: F.col(c).cast("timestamp") for c in ("publicationTimeUtc", "dateTimeUtc")}
    return df.withColumns(times | {
        "tso": F.lit("DK_TSO"), "cnecType": F.lit("BRANCH"), "direction": F.lit("DIRECT"), "fmax": F.lit(100.0),
        "aac": F.lit(0.0), "nonRedundant": F.lit(True)})


def row(number, hour, name, ram, cont="BASECASE", published="2024-12-31 10:00:00", zone="DK1", price=0.0):
    return (number, published, f"2025-01-01 {hour:02d}:00:00", zone, name, cont, ram, price)


def test_sole_blockers_under_several_contingencies(spark):
    rows = [row(1, 0, "A", 10.0), row(2, 0, "A", 20.0, "outage 1"), row(3, 0, "A", 90.0, "outage 2"),  # A alone
            row(4, 0, "B", 70.0), row(5, 1, "A", 10.0), row(6, 1, "B", 10.0),  # both
            row(7, 2, "B", 69.0, zone=" DK1\t"), row(8, 2, "A", 70.0), row(9, 3, "C", 80.0),  # B alone; none
            row(10, 4, "A", 10.0, zone="SE4"), row(11, 5, "D", None)]
    for given in (rows, rows + rows[:5]):
        got = {tuple(r) for r in sole_blockers(study_scope(domain(spark, given))).collect()}
        assert got == {("DK1", "A", 2, 1, 50.0), ("DK1", "B", 2, 1, 50.0)}


def test_correction_impact_by_hand_and_law(spark):
    later = "2024-12-31 12:00:00"
    rows = [row(1, 0, "A", 10.0), row(2, 0, "A", 90.0, published=later),  # gained
            row(3, 1, "A", 90.0), row(4, 1, "A", 20.0, published=later),  # lost
            row(5, 2, "A", 70.0),  # published once
            row(7, 3, "A", 10.0), row(6, 3, "A", 80.0),  # published together: the smaller id is first
            row(8, 4, "A", 90.0), row(9, 4, "A", None, published=later)]  # no score in the latest set
    for given in (rows, rows + rows[::2]):
        got = correction_impact(domain(spark, given)).collect()
        assert [tuple(r) for r in got] == [("DK1", 4, 3, 2, 1, 2, 75.0, 50.0)]
        assert got[0].compliant_latest == got[0].compliant_first + got[0].gained_mtus - got[0].lost_mtus


SCORES = "biddingZoneFrom string, dateTimeUtc timestamp_ntz, worst_cnec string, ratio double"


def scores(spark, ratios, month="01"):
    from datetime import datetime
    rows = [("DK1", datetime.fromisoformat(f"2025-{month}-01T{i:02d}:00"), name, ratio) for i, (name, ratio) in enumerate(ratios)]
    return spark.createDataFrame(rows, SCORES)


def test_gap_to_target_is_exact(spark):
    seven = [("ok", 0.9)] * 7 + [("B", 0.1), ("A", 0.2), ("A", 0.3)]
    got = gap_to_target(scores(spark, seven)).orderBy("rank").collect()
    assert [tuple(r)[2:] for r in got] == [(1, 10, 7, 0, "A", 2), (2, 10, 7, 0, "B", 1)]
    got = gap_to_target(scores(spark, seven), target=0.71).collect()
    assert {r.missing_mtus for r in got} == {1}
    whole = gap_to_target(scores(spark, [("ok", 0.7)] * 3)).collect()
    assert [tuple(r)[2:] for r in whole] == [(1, 3, 3, 0, None, 0)]
    none = gap_to_target(scores(spark, [("é", 0.1), ("z", 0.1)])).orderBy("rank").collect()
    assert [tuple(r)[2:] for r in none] == [(1, 2, 0, 2, "z", 1), (2, 2, 0, 2, "é", 1)]


def test_gap_never_falls_with_the_target(spark):
    some = scores(spark, [("A", random.Random(5).choice((0.1, 0.9))) for _ in range(23)])
    gaps = [gap_to_target(some, target=t).first().missing_mtus for t in (0, 0.1, 0.3, 0.5, 0.7, 0.9, 1)]
    assert gaps == sorted(gaps)


@pytest.fixture(scope="module")
def random_domain(spark):
    rng = random.Random(11)
    rows = [row(i, rng.randrange(12), rng.choice("ABC"), rng.choice((10.0, 60.0, 70.0, 95.0)), str(rng.randrange(3)),
                f"2024-12-31 {rng.randrange(10, 20)}:00:00", rng.choice(("DK1", "DK2")), rng.choice((0.0, 5.0)))
            for i in range(300)]
    return domain(spark, rows)


def test_laws_on_random_rows(spark, random_domain):
    scoped = study_scope(random_domain)
    rate = {r.biddingZoneFrom: r for r in compliance_rate(worst_constraint_scores(scoped, zones="DK1,DK2")).collect()}
    alone = {}
    for r in sole_blockers(scoped).collect():
        alone[r.biddingZoneFrom] = alone.get(r.biddingZoneFrom, 0) + r.sole_mtus
        assert 0 <= r.sole_mtus <= r.blocked_mtus
    assert all(n <= rate[z].total_mtus - rate[z].compliant_mtus for z, n in alone.items())
    unlike = disagreements(all_method_scores(scoped)).collect()
    assert unlike and all(r.acer_ratio < 0.7 <= r.method_ratio for r in unlike)
