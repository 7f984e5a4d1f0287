"""Edge cases: empty input, empty zone lists, missing columns, custom bands, mixed resolutions.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from gridmargin.operators.methods import (
    cnec_hours_scores,
    market_weighted_scores,
    worst_constraint_scores,
)
from gridmargin.operators.prices import converged_mtus, exclude_converged
from gridmargin.operators.reports import band_distribution, compliance_rate
from gridmargin.operators.scope import shadow_price_adjust, study_scope

ROWS = ("id long, dateTimeUtc timestamp, biddingZoneFrom string, cnecName string, tso string, "
        "cnecType string, fmax double, ram double, aac double, shadowPrice double, nonRedundant boolean")


def test_empty_input_keeps_the_result_shape(spark):
    empty = study_scope(spark.createDataFrame([], ROWS))
    acer = worst_constraint_scores(empty)
    assert acer.columns == ["dateTimeUtc", "biddingZoneFrom", "cnecName", "worst_cnec", "ratio"]
    assert acer.count() == 0
    assert cnec_hours_scores(empty).columns == ["dateTimeUtc", "biddingZoneFrom", "worst_cnec", "ratio"]
    assert market_weighted_scores(empty).count() == 0
    assert compliance_rate(acer).count() == 0
    assert band_distribution(acer).count() == 0


def test_empty_zone_list_keeps_nothing(spark):
    rows = study_scope(spark.createDataFrame(
        [(1, datetime(2025, 1, 1), "DK1", "A", "DK_TSO", "BRANCH", 100.0, 50.0, 0.0, 0.0, True)], ROWS))
    assert worst_constraint_scores(rows, zones=[]).count() == 0
    assert worst_constraint_scores(rows, zones="").count() == 0
    assert cnec_hours_scores(rows, zones=[]).count() == 0


def test_missing_columns_are_reported(spark):
    df = spark.createDataFrame([(1, "DK1")], "id long, biddingZoneFrom string")
    with pytest.raises(KeyError, match="dateTimeUtc"):
        worst_constraint_scores(df)
    with pytest.raises(KeyError, match="shadowPrice"):
        shadow_price_adjust(df.withColumnRenamed("id", "ratio"))
    with pytest.raises(KeyError, match="tso"):
        study_scope(df)


def test_custom_bands_with_threshold_inside_a_band(spark):
    scores = spark.createDataFrame(
        [(datetime(2025, 1, 1, h), "DK1", r) for h, r in enumerate((0.1, 0.65, 0.75, 0.95))],
        "dateTimeUtc timestamp, biddingZoneFrom string, ratio double",
    )
    bands = {r.band_index: (r.band, r.pct_compliant, r.pct_noncompliant) for r in band_distribution(
        scores, edges=(0.0, 0.6, 0.9, 1.0), labels=("low", "middle", "high")).collect()}
    assert bands[0] == ("low", 0.0, 25.0)
    assert bands[1] == ("middle", 25.0, 25.0)  # 0.65 below and 0.75 above the 70% threshold
    assert bands[2] == ("high", 25.0, 0.0)
    with pytest.raises(ValueError):
        band_distribution(scores, edges=(0.0, 1.0), labels=("a", "b"))


def test_hourly_prices_do_not_cover_quarter_hours(spark):
    dedup = spark.createDataFrame(
        [(datetime(2025, 10, 1, 0), "DK1", 10.0), (datetime(2025, 10, 1, 0), "DK2", 10.0)],
        "mtu timestamp, zone string, price double",
    )
    conv = converged_mtus(dedup)
    rows = spark.createDataFrame(
        [(i, datetime(2025, 10, 1, 0, 15 * i), "DK1", "A", 0.5) for i in range(4)],
        "id long, dateTimeUtc timestamp, biddingZoneFrom string, cnecName string, ratio double",
    )
    left = sorted(r.id for r in exclude_converged(rows, conv).collect())
    assert left == [1, 2, 3]  # only the on-the-hour quarter matches the hourly price exactly


def test_price_regions_follow_long_chains(spark):
    from gridmargin.operators.prices import price_coupling_clusters

    t = datetime(2025, 1, 1)
    # Made-up prices. DK1, DK2, SE4, PL, LT, EE and FI all price 10 and form one chain of open
    # borders. SE3, NO1 and NO2 price 11 and form a second region. DE_LU (12) borders no zone
    # with its price, and XX has no border at all.
    prices = {"FI": 10.0, "EE": 10.0, "LT": 10.0, "PL": 10.0, "SE4": 10.0, "DK2": 10.0,
              "DK1": 10.0, "SE3": 11.0, "DE_LU": 12.0, "NO2": 11.0, "NO1": 11.0, "XX": 10.0}
    dedup = spark.createDataFrame([(t, z, p) for z, p in prices.items()],
                                  "mtu timestamp, zone string, price double")
    got = {r.zone: (r.region, r.region_size) for r in price_coupling_clusters(dedup).collect()}
    chain = ["DK1", "DK2", "EE", "FI", "LT", "PL", "SE4"]
    for z in chain:
        assert got[z] == ("DK1", len(chain))
    assert got["SE3"] == ("NO1", 3) and got["NO2"] == ("NO1", 3) and got["NO1"] == ("NO1", 3)
    assert got["DE_LU"] == ("DE_LU", 1)
    assert got["XX"] == ("XX", 1)


def test_episodes_cross_midnight_and_skip_unscored_mtus(spark):
    from gridmargin.plans.profiles import episodes

    def at(day, hour):
        return datetime(2025, 1, day, hour)

    # Made-up scores for one zone: a run at the very start, a run over midnight with an
    # unscored hour inside it, and a final run of one MTU.
    scores = [(at(1, 0), 0.1), (at(1, 1), 0.2), (at(1, 2), 0.9),
              (at(1, 22), 0.5), (at(1, 23), 0.4), (at(2, 1), 0.3),  # 02-01 00:00 has no score
              (at(2, 2), 0.8), (at(3, 5), 0.6)]
    df = spark.createDataFrame([(t, "DK1", r) for t, r in scores],
                               "dateTimeUtc timestamp, biddingZoneFrom string, ratio double")
    got = sorted((r.start_mtu, r.end_mtu, r.mtus, r.min_ratio) for r in episodes(df).collect())
    assert got == [
        (at(1, 0), at(1, 1), 2, 0.1),
        (at(1, 22), at(2, 1), 3, 0.3),
        (at(3, 5), at(3, 5), 1, 0.6),
    ]


def test_rollup_levels(spark):
    from gridmargin.operators.reports import compliance_rate, month_of, rollup_rates

    # Made-up scores: DK1 in two months, DK2 in one.
    scores = spark.createDataFrame(
        [(datetime(2025, 1, 1), "DK1", 0.9), (datetime(2025, 2, 1), "DK1", 0.1),
         (datetime(2025, 1, 2), "DK2", 0.8), (datetime(2025, 1, 3), "DK2", 0.75)],
        "dateTimeUtc timestamp, biddingZoneFrom string, ratio double",
    )
    got = {(r.level, r.biddingZoneFrom, str(r.month) if r.month else None): (r.total_mtus, r.compliant_mtus)
           for r in rollup_rates(scores).collect()}
    assert got == {
        ("zone_month", "DK1", "2025-01-01"): (1, 1), ("zone_month", "DK1", "2025-02-01"): (1, 0),
        ("zone_month", "DK2", "2025-01-01"): (2, 2),
        ("zone", "DK1", None): (2, 1), ("zone", "DK2", None): (2, 2),
        ("total", None, None): (4, 3),
    }
    monthly = {(r.biddingZoneFrom, str(r.month)): r.pct
               for r in compliance_rate(scores, by={"month": month_of()}).collect()}
    assert monthly == {("DK1", "2025-01-01"): 100.0, ("DK1", "2025-02-01"): 0.0, ("DK2", "2025-01-01"): 100.0}


def test_zone_spelling_report(spark):
    from gridmargin.plans.domain import zone_code_anomalies

    # Made-up zone spellings in both inputs.
    domain = spark.createDataFrame([("DK1",), (" DK1",), ("dk1",), (None,), (" ",), ("DK1",)],
                                   "biddingZoneFrom string")
    spot = spark.createDataFrame([("SE4\t",), ("SE4",)], "MapCode string")
    got = {(r.source, r.raw_value): (r.clean_value, r.rows) for r in zone_code_anomalies(domain, spot).collect()}
    assert got == {
        ("flow_domain", " DK1"): ("DK1", 1),
        ("flow_domain", "dk1"): ("dk1", 1),
        ("flow_domain", None): (None, 1),
        ("flow_domain", " "): ("", 1),
        ("day_ahead_price_raw", "SE4\t"): ("SE4", 1),
    }


def test_pairwise_convergence_share(spark):
    from gridmargin.operators.prices import price_convergence_share

    # Made-up prices over three MTUs; SE4 is missing at the last one.
    rows = [(datetime(2025, 1, 1, h), z, p) for h, prices in enumerate(
        [{"DK1": 1.0, "DK2": 1.0, "SE4": 2.0}, {"DK1": 3.0, "DK2": 3.0, "SE4": 3.0}, {"DK1": 4.0, "DK2": 5.0}]
    ) for z, p in prices.items()]
    dedup = spark.createDataFrame(rows, "mtu timestamp, zone string, price double")
    got = {(r.zone_a, r.zone_b): (r.both_priced, r.equal_mtus, r.share)
           for r in price_convergence_share(dedup, ["SE4", "DK2", "DK1", "NO9"]).collect()}
    assert got == {("DK1", "DK2"): (3, 2, 2 / 3), ("DK1", "SE4"): (2, 1, 0.5), ("DK2", "SE4"): (2, 1, 0.5)}
