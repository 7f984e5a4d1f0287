"""Hand-worked cases on small tables built here, odd rows included.

All rows, names and prices are made up for the tests.

The operator is 'ENERGINET' in these rows, so the scope is called with that
operator.  ``id`` is the input position, which decides ties.
"""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from gridmargin.operators.methods import (
    cnec_hours_scores,
    market_weighted_scores,
    worst_constraint_scores,
)
from gridmargin.operators.prices import (
    converged_mtus,
    exclude_converged,
    parse_spot_prices,
    spot_price_dedup,
)
from gridmargin.operators.reports import band_distribution, compliance_rate
from gridmargin.operators.scope import non_redundant, shadow_price_adjust, study_scope

T0, T1, T2 = (datetime(2025, 1, 1, h) for h in range(3))

DOMAIN_COLUMNS = ("id long, dateTimeUtc timestamp, biddingZoneFrom string, cnecName string, "
                  "tso string, cnecType string, fmax double, ram double, aac double, "
                  "shadowPrice double, nonRedundant boolean")

DOMAIN_ROWS = [
    (1, T0, "DK1", "B", "ENERGINET", "BRANCH", 100.0, 40.0, 10.0, 5.0, True),
    (2, T0, "DK1", "A", "ENERGINET", "BRANCH", 200.0, 100.0, 0.0, 0.0, True),
    (3, T0, "DK1", "C", "ENERGINET", "BRANCH", 100.0, 80.0, 10.0, None, False),
    (4, T1, "DK1", "A", "ENERGINET", "BRANCH", 100.0, 60.0, 10.0, 2.0, True),
    (5, T1, "DK1", "B", "ENERGINET", "BRANCH", 100.0, 120.0, 0.0, -1.0, True),
    (6, T0, "DK2", "D", "ENERGINET", "BRANCH", 100.0, 10.0, 0.0, 0.0, True),
    (7, T0, "DK2", "D", "ENERGINET", "BRANCH", 100.0, 20.0, 0.0, 0.0, True),
    (8, T1, "DK2", "D", "ENERGINET", "BRANCH", 100.0, 0.0, 0.0, 3.0, True),
    (9, T2, "DK2", "E", "ENERGINET", "BRANCH", None, 50.0, 0.0, 0.0, True),
    (10, T0, "SE4", "F", "ENERGINET", "BRANCH", 100.0, 90.0, 0.0, 0.0, True),
    (11, T0, "DK1", "G", "ENERGINET", "BRANCH", 0.0, 10.0, 0.0, 0.0, True),
    (12, T0, "DK1", "H", "OTHER", "BRANCH", 100.0, 10.0, 0.0, 0.0, True),
    (13, T0, "DK1", "I", "ENERGINET", "OTHER", 100.0, 10.0, 0.0, 0.0, True),
    (14, T2, " DK1 ", "J", "ENERGINET", "BRANCH", 100.0, 30.0, 0.0, 0.0, False),
    # Odd rows: NaN capacity, null zone, tab and no-break space padding, NaN shadow price.
    (15, T2, "DK2", "K", "ENERGINET", "BRANCH", float("nan"), 10.0, 0.0, 0.0, True),
    (16, T1, None, "L", "ENERGINET", "BRANCH", 100.0, 10.0, 0.0, 0.0, True),
    (17, T2, "\tDK2\u00a0", "M", "ENERGINET", "BRANCH", 100.0, 95.0, 0.0, float("nan"), True),
]


@pytest.fixture()
def scoped(spark):
    domain = spark.createDataFrame(DOMAIN_ROWS, DOMAIN_COLUMNS)
    return study_scope(domain, tso="ENERGINET")


def as_dict(df, key=("biddingZoneFrom", "dateTimeUtc"), value="ratio"):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_scope_keeps_missing_fmax_and_drops_zero(scoped):
    ids = sorted(r.id for r in scoped.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 14, 15, 16, 17]
    ratios = {r.id: r.ratio for r in scoped.collect()}
    assert ratios[9] is None and ratios[15] is None
    assert ratios[1] == 0.5


def test_acer_worst_constraint(scoped):
    scores = worst_constraint_scores(scoped, zones=["DK1", "DK2"])
    rows = {(r.biddingZoneFrom, r.dateTimeUtc): (r.worst_cnec, r.ratio) for r in scores.collect()}
    assert rows == {
        ("DK1", T0): ("B", 0.5),   # tie with A goes to the earlier record
        ("DK1", T1): ("A", 0.7),
        ("DK1", T2): ("J", 0.3),   # padded zone trimmed
        ("DK2", T0): ("D", 0.1),
        ("DK2", T1): ("D", 0.0),
        ("DK2", T2): ("M", 0.95),  # tab and no-break space trimmed
    }
    all_zones = worst_constraint_scores(scoped, zones=None)
    assert as_dict(all_zones)[("SE4", T0)] == 0.9
    assert None not in {r.biddingZoneFrom for r in all_zones.collect()}


def test_acer_comma_string_zones(scoped):
    assert worst_constraint_scores(scoped, zones=" DK2 , ").count() == 3


def test_cnec_hours_can_go_negative(scoped):
    scores = as_dict(cnec_hours_scores(scoped))
    assert scores[("DK1", T0)] == pytest.approx(1 / 3)
    assert scores[("DK1", T1)] == 1.0
    assert scores[("DK2", T0)] == -1.0
    assert scores[("DK2", T1)] == 0.0
    assert ("DK1", T2) not in scores  # exact zone match, no trimming


def test_market_weighted(scoped):
    scores = as_dict(market_weighted_scores(scoped))
    assert scores[("DK1", T0)] == pytest.approx(0.375)
    assert scores[("DK2", T0)] == 0.0
    assert scores[("DK2", T1)] is None  # zero total weight


def test_shadow_price_forgiveness(scoped):
    adjusted = shadow_price_adjust(scoped)
    acer = as_dict(worst_constraint_scores(adjusted, zones=None, tie_breakers=(), trim=False))
    assert acer[("DK1", T0)] == 0.5
    assert acer[("DK2", T0)] == 1.0
    assert acer[("DK2", T1)] == 0.0
    assert acer[("DK2", T2)] == 1.0  # missing fmax, not binding
    hours = as_dict(cnec_hours_scores(adjusted))
    assert hours[("DK1", T0)] == pytest.approx(2 / 3)


def test_rates_and_bands(scoped):
    scores = worst_constraint_scores(scoped, zones=["DK1", "DK2"]).where(
        ~F.col("cnecName").isin("M")
    )
    rate = {r.biddingZoneFrom: (r.total_mtus, r.compliant_mtus, r.pct)
            for r in compliance_rate(scores).collect()}
    assert rate["DK1"] == (3, 1, pytest.approx(100 / 3))
    assert rate["DK2"] == (2, 0, 0.0)
    bands = {(r.biddingZoneFrom, r.band_index): (r.pct_compliant, r.pct_noncompliant)
             for r in band_distribution(scores).collect()}
    assert bands[("DK1", 0)] == (0.0, 0.0)
    assert bands[("DK1", 1)] == (0.0, pytest.approx(100 / 3))
    assert bands[("DK1", 3)] == (pytest.approx(100 / 3), 0.0)
    assert bands[("DK2", 0)] == (0.0, 100.0)
    assert len(bands) == 8


def test_band_infinity_counts_in_denominator(spark):
    scores = spark.createDataFrame(
        [(T0, "DK1", float("inf")), (T1, "DK1", 0.1)],
        "dateTimeUtc timestamp, biddingZoneFrom string, ratio double",
    )
    bands = {r.band_index: (r.pct_compliant, r.pct_noncompliant)
             for r in band_distribution(scores).collect()}
    assert bands[0] == (0.0, 50.0)
    assert sum(c + u for c, u in bands.values()) == 50.0


SPOT_LINES = [
    ("a.csv", 2, "2025-01-01 00:00:00.000", "DK1", "50,5"),
    ("a.csv", 3, "2025-01-01 00:00:00.000", "DK1", "99"),
    ("a.csv", 4, "2025-01-01T00:00:00Z", " DK2", "50.5"),
    ("a.csv", 5, "2025-01-01T00:00Z", "SE4", "60"),
    ("a.csv", 6, "2025-01-01 00:00:00.000", "NO2", "10"),
    ("a.csv", 7, "2025-01-01 01:00:00.000", "DK1", "bad"),
    ("a.csv", 8, "2025-01-01 01:00:00.000", "DK1", "30"),
    ("a.csv", 9, "2025-01-01 01:00:00.000", "DK2\t", "30"),
    ("a.csv", 10, "2025-01-01 01:00:00.000", "SE4", "30"),
    ("a.csv", 11, "2025-01-01 02:00:00.000", "DK1", "20"),
    ("a.csv", 12, "2025-01-01 02:00:00.000", "DK2", "1.234,5"),
    # Odd lines: an offset, an empty zone, an unparseable time, a sign.
    ("b.csv", 2, "2025-01-01T03:00:00+01:00", "DK1", "-5"),
    ("b.csv", 3, "2025-01-01 02:00:00.000", " ", "20"),
    ("b.csv", 4, "01/02/2025 00:00", "DK1", "20"),
]


@pytest.fixture()
def spot(spark):
    raw = spark.createDataFrame(
        SPOT_LINES, "source_file string, line_no long, DateTimeUTC string, MapCode string, PricePerMWh string"
    )
    return parse_spot_prices(raw)


def test_spot_parsing(spot):
    rows = {(r.source_file, r.line_no): r for r in spot.collect()}
    assert rows[("a.csv", 2)].price == 50.5
    assert rows[("a.csv", 12)].price is None
    assert rows[("a.csv", 5)].mtu == T0
    assert rows[("b.csv", 2)].mtu == T2  # +01:00 converted to UTC
    assert rows[("b.csv", 2)].price == -5.0
    assert rows[("b.csv", 4)].mtu is None
    assert rows[("a.csv", 4)].MapCode == " DK2"  # raw code kept


def test_spot_dedup_and_convergence(spot):
    dedup = spot_price_dedup(spot)
    kept = sorted((r.source_file, r.line_no) for r in dedup.collect())
    assert kept == [("a.csv", n) for n in (2, 4, 5, 6, 8, 9, 10, 11)]  # a.csv sorts before b.csv
    conv = sorted((r.assessed_zone, r.mtu) for r in converged_mtus(dedup).collect())
    assert conv == [("DK1", T0), ("DK1", T1), ("DK2", T1)]


def test_price_convergence_exclusion(spark, scoped, spot):
    rows = non_redundant(scoped)
    left = exclude_converged(rows, converged_mtus(spot_price_dedup(spot)))
    assert sorted(r.id for r in left.collect()) == [6, 7, 9, 10, 15, 16, 17]
    scores = worst_constraint_scores(left, zones=["DK1", "DK2"], trim=False)
    rate = {r.biddingZoneFrom: (r.total_mtus, r.compliant_mtus) for r in compliance_rate(scores).collect()}
    assert rate == {"DK2": (2, 1)}


LINK_ROWS = [
    (1, "2025-01-01T00:00:00Z", "DK1_GB_EXP", "ENERGINET", 1000.0, 1000.0, 400.0, 0.0, 0.0),
    (2, "2025-01-01T00:00:00Z", "X DK1", "ENERGINET", 1000.0, 600.0, 0.0, 0.5, 0.25),
    (3, "2025-01-01 00:00:00", "Y DK2-DK1", "ENERGINET", 1000.0, 750.0, 0.0, 0.0, 0.25),
    (4, "2025-01-01T01:00:00Z", "X DK1", "ENERGINET", 1000.0, 800.0, 0.0, 0.5, 0.25),
    (5, "2025-01-01T00:00:00Z", "Z DK2", "ENERGINET", 0.0, 50.0, 0.0, 0.0, 0.0),
    # Odd rows: no whole-word zone, a bad time.
    (6, "2025-01-01T00:00:00Z", "W DK1Ø", "ENERGINET", 1000.0, 10.0, 0.0, 0.0, 0.0),
    (7, "not a time", "V DK1", "ENERGINET", 1000.0, 900.0, 0.0, 0.0, 0.0),
]


def test_zone_arguments_take_every_form(spark):
    # Made-up rows of three zones.
    from gridmargin.operators.methods import cnec_hours_scores, market_weighted_scores
    from gridmargin.operators.scope import shadow_price_adjust

    rows = spark.createDataFrame(
        [(z, "A", 0.8, 80.0, 0.0, 1.0) for z in ("DK1", "DK2", "SE4")],
        "biddingZoneFrom string, cnecName string, ratio double, ram double, aac double, shadowPrice double",
    ).withColumn("dateTimeUtc", F.lit("2025-01-01 00:00:00").cast("timestamp"))
    for method in (cnec_hours_scores, market_weighted_scores, shadow_price_adjust):
        for zones in (None, "DK1, DK2", ["DK1", "DK2"]):
            found = {r.biddingZoneFrom for r in method(rows, zones=zones).collect()}
            assert found == {"DK1", "DK2"}, (method, zones)


def test_price_share_of_one_zone_is_empty(spark):
    from gridmargin.operators.prices import price_convergence_share

    dedup = spark.createDataFrame([("2025-01-01", "DK1", 1.0)], "mtu string, zone string, price double")
    assert price_convergence_share(dedup).count() == 0


def test_published_price_headers_are_read(spark):
    from gridmargin.operators.prices import parse_spot_prices

    raw = spark.createDataFrame(
        [("f", 2, "2025-01-01 00:00:00", "DK1", "1,5")],
        "source_file string, line_no long, `DateTime(UTC)` string, MapCode string, `Price[Currency/MWh]` string")
    assert [(r.MapCode, r.price) for r in parse_spot_prices(raw).collect()] == [("DK1", 1.5)]
