"""Reports over a small data folder whose results were worked out by hand.

All constraints, capacities and prices are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridmargin.plans import compliance, domain, prices, profiles

DAY = datetime(2025, 1, 1, tzinfo=timezone.utc)
MONTH = date(2025, 1, 1)
NAN = float("nan")
EARLY = -14.0  # hours from the start of the day to the usual publication

# id, hour, zone, border, constraint, contingency, fmax, ram, aac, shadow price, publication hour
DOMAIN = [
    (1, 0, "DK1", "DK2", "A", "BASE", 100.0, 50.0, 10.0, 5.0, EARLY),
    (2, 0, "DK1", None, "B", "N-1", 100.0, 80.0, 0.0, 0.0, EARLY),
    (3, 1, "DK1", "DK2", "A", "BASE", 100.0, 60.0, 0.0, 3.0, EARLY),
    (4, 1, "DK1", None, "B", "N-1", 100.0, 40.0, 0.0, None, EARLY),
    (5, 2, "DK1", "DK2", "A", "BASE", 100.0, 90.0, 0.0, 0.0, EARLY),
    (6, 0, "DK2", "DK1", "C", "BASE", 200.0, 100.0, 0.0, 7.0, EARLY),
    (7, 0, "DK2", "DK1", "C", "BASE", 200.0, 180.0, 0.0, 2.0, 3.5),  # a late second version of row 6
    (8, 1, "DK2", "SE4", "C", "BASE", 100.0, 70.0, 0.0, 0.0, 1.0),  # published as its hour begins
    (9, 2, "DK2", "DK1", "D", "BASE", 0.0, 10.0, 0.0, 0.0, EARLY),
    (10, None, "DK2", "DK1", "C", "BASE", 100.0, 10.0, 0.0, 0.0, EARLY),
    (11, 2, "DK2", "DK1", "E", "BASE", 100.0, NAN, 0.0, 0.0, EARLY),
    (12, 2, " ", "DK1", "F", "BASE", 100.0, 10.0, 0.0, 0.0, EARLY),
]

# line, time, zone, price
PRICES = [
    (2, "2025-01-01 00:00:00.000", "DK1", "10.0"), (3, "2025-01-01 00:00:00.000", "DK2", "10.0"),
    (4, "2025-01-01 00:00:00.000", "SE4", "20.0"), (5, "2025-01-01 01:00:00.000", "DK1", "5.0"),
    (6, "2025-01-01 01:00:00.000", "DK1", "5.0"), (7, "2025-01-01 01:00:00.000", "DK2", "7.0"),
    (8, "soon", "DK1", "1.0"), (9, "2025-01-01 02:00:00.000", "DK1", "abc"),
    (9, "2025-01-01 02:00:00.000", "DK1", "abc"), (10, "2025-01-01 02:00:00.000", "", "3.0"),
]


def at(hours: float | None) -> datetime | None:
    return None if hours is None else DAY + timedelta(hours=hours)


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="gridmargin-reports-")
    times = pa.timestamp("us", "UTC")
    rows = [{
        "id": i, "dateTimeUtc": at(hour), "tso": "DK_TSO", "cnecName": name, "cnecType": "BRANCH", "contName": cont,
        "direction": "DIRECT", "biddingZoneFrom": zone, "biddingZoneTo": border, "fmax": fmax, "imax": 0.0, "frm": 0.0,
        "fref": 0.0, "ram": ram, "aac": aac, "shadowPrice": shadow, "nonRedundant": True, "ptdf_DK1": 0.0,
        "ptdf_DK2": 0.0, "ptdf_SE4": 0.0, "ptdf_DE_LU": 0.0, "publicationTimeUtc": at(published),
    } for i, hour, zone, border, name, cont, fmax, ram, aac, shadow, published in DOMAIN]
    table = pa.Table.from_pylist(rows)
    for name in ("dateTimeUtc", "publicationTimeUtc"):
        table = table.set_column(table.schema.get_field_index(name), name, table[name].cast(times))
    pq.write_table(table, os.path.join(path, "flow_domain.parquet"))
    pq.write_table(pa.Table.from_pylist([{
        "source_file": "a.csv", "line_no": line, "DateTimeUTC": time, "ResolutionCode": "PT60M", "AreaCode": zone,
        "AreaDisplayName": zone, "AreaTypeCode": "BZN", "MapCode": zone, "ContractType": "A01", "Sequence": "1",
        "PricePerMWh": price, "Currency": "EUR", "UpdateTimeUTC": "2024-12-31 12:00:00.000",
    } for line, time, zone, price in PRICES]), os.path.join(path, "day_ahead_price_raw.parquet"))
    return path


CASES = {
    profiles.worst_cnec_frequency: (
        "biddingZoneFrom worst_cnec worst_mtus noncompliant_mtus min_ratio",
        [("DK1", "A", 2, 1, 0.6), ("DK1", "B", 1, 1, 0.4), ("DK2", "C", 2, 1, 0.5)]),
    profiles.top_limiting_cnecs: (  # equal counts go by name
        "biddingZoneFrom rank worst_cnec noncompliant_mtus",
        [("DK1", 1, "A", 1), ("DK1", 2, "B", 1), ("DK2", 1, "C", 1)]),
    profiles.binding_constraint_summary: (
        "biddingZoneFrom cnecName binding_mtus binding_rows shadow_sum shadow_max",
        [("DK1", "A", 2, 2, 8.0, 5.0), ("DK2", "C", 1, 2, 9.0, 7.0)]),
    profiles.capacity_shortfall: (  # DK1 lacks 10 and 30 MW, DK2 40 of the 140 MW it owes
        "biddingZoneFrom month mtus short_mtus shortfall_mw max_shortfall_mw",
        [("DK1", MONTH, 3, 2, 40.0, 30.0), ("DK2", MONTH, 2, 1, 40.0, 40.0)]),
    profiles.ratio_percentiles_exact: (
        "biddingZoneFrom month q value n",
        [("DK1", MONTH, 0.25, 0.4, 3), ("DK1", MONTH, 0.5, 0.6, 3), ("DK1", MONTH, 0.75, 0.9, 3),
         ("DK2", MONTH, 0.25, 0.5, 2), ("DK2", MONTH, 0.5, 0.5, 2), ("DK2", MONTH, 0.75, 0.7, 2)]),
    profiles.border_compliance_rate: (
        "biddingZoneFrom border_to total_mtus compliant_mtus pct",
        [("DK1", "DK2", 3, 1, 100 / 3), ("DK1", "internal", 2, 1, 50.0), ("DK2", "DK1", 1, 0, 0.0),
         ("DK2", "SE4", 1, 1, 100.0)]),
    profiles.contingency_limiting_frequency: (
        "biddingZoneFrom contName worst_mtus noncompliant_mtus min_ratio",
        [("DK1", "BASE", 2, 1, 0.6), ("DK1", "N-1", 1, 1, 0.4), ("DK2", "BASE", 2, 1, 0.5)]),
    compliance.hour_of_day_profile: (
        "biddingZoneFrom hour total_mtus compliant_mtus pct mean_ratio",
        [("DK1", 0, 1, 0, 0.0, 0.6), ("DK1", 1, 1, 0, 0.0, 0.4), ("DK1", 2, 1, 1, 100.0, 0.9),
         ("DK2", 0, 1, 0, 0.0, 0.5), ("DK2", 1, 1, 1, 100.0, 0.7)]),
    compliance.capacity_weight_rows: (
        "id compliant weight weight_compliant weight_noncompliant",
        [(1, False, 60.0, 0.0, 60.0), (2, True, 80.0, 80.0, 0.0), (3, False, 60.0, 0.0, 60.0),
         (4, False, 40.0, 0.0, 40.0), (5, True, 90.0, 90.0, 0.0), (6, False, 100.0, 0.0, 100.0),
         (7, True, 180.0, 180.0, 0.0), (8, True, 70.0, 70.0, 0.0)]),
    domain.validate_flow_domain: (
        "id valid reason",
        [(i, True, None) for i in range(1, 9)]
        + [(9, False, "zero_fmax"), (10, False, "missing_mtu"), (11, False, "missing_ram"), (12, False, "missing_zone")]),
    domain.domain_key_conflicts: (
        "cnecName contName versions ram_values", [("C", "BASE", 2, 2)]),
    domain.late_publication_report: (
        "day rows late_rows max_delay_hours", [(MONTH, 11, 1, 3.5)]),
    prices.spot_price_quarantine_table: (  # a bad line that was delivered twice is reported twice
        "source_file line_no reason raw_time raw_price",
        [("a.csv", 8, "bad_time", "soon", "1.0"), ("a.csv", 9, "bad_price", "2025-01-01 02:00:00.000", "abc"),
         ("a.csv", 9, "bad_price", "2025-01-01 02:00:00.000", "abc"),
         ("a.csv", 10, "missing_zone", "2025-01-01 02:00:00.000", "3.0")]),
    prices.spot_price_daily_stats_table: (
        "zone day mtus min_price max_price avg_price",
        [("DK1", MONTH, 2, 5.0, 10.0, 7.5), ("DK2", MONTH, 2, 7.0, 10.0, 8.5), ("SE4", MONTH, 1, 20.0, 20.0, 20.0)]),
    prices.compliance_by_convergence: (  # DK1 and DK2 agree at midnight, SE4 does not
        "biddingZoneFrom converged total_mtus compliant_mtus pct",
        [("DK1", False, 2, 1, 50.0), ("DK1", True, 1, 0, 0.0), ("DK2", False, 2, 1, 50.0)]),
    prices.price_coverage_of_domain: (
        "biddingZoneFrom domain_mtus priced_mtus unpriced_mtus", [("DK1", 3, 2, 1), ("DK2", 2, 2, 0)]),
}


@pytest.mark.parametrize("report", CASES, ids=lambda report: report.__name__)
def test_report(spark, folder, report):
    columns, want = CASES[report]
    found = report(spark, folder).select(*columns.split()).collect()
    rounded = [tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in found]
    expected = [tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in want]
    assert sorted(rounded, key=str) == sorted(expected, key=str)
