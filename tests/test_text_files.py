"""Text files held as rows: headers, line ends, quotes, restarts, and the studies that start from them.

All file contents are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from gridmargin.operators.prices import check_spot_lines, spot_file_prices
from gridmargin.plans import prices as P
from gridmargin.streaming import jobs as S

FILES = "id long, file_name string, content string"

PLAIN = ("DateTime(UTC)\tMapCode\tPrice[Currency/MWh]\tSequence\tUpdateTime(UTC)\n"
         "2025-01-01 00:00:00.000\tDK1\t50,5\t1\t2024-12-31 12:00:00.000\n"
         "2025-01-01 00:00:00.000\t DK2\t50.5\t\t2024-12-31 12:00:00.000\n")
# Other order, padded names, CRLF, no sequence or update time, two equal lines, no end of the last line.
PADDED = (" Price[Currency/MWh] \tMapCode\t DateTime(UTC)\r\n30\tDK1\t2025-01-01T01:00Z\r\n"
          "n/e\tDK2\t2025-01-01T01:00Z\r\nn/e\tDK2\t2025-01-01T01:00Z")
PRICES = {("a.csv", 2): ("00", "DK1", 50.5, 1.0), ("a.csv", 3): ("00", " DK2", 50.5, None),
          ("b.csv", 2): ("01", "DK1", 30.0, None), ("b.csv", 3): ("01", "DK2", None, None),
          ("b.csv", 4): ("01", "DK2", None, None)}


def found_prices(df):
    rows = df.collect()
    out = {(r.file_name, r.line_no): (f"{r.mtu:%H}", r.MapCode, r.price, r.sequence) for r in rows}
    assert len(out) == len(rows)
    return out


def test_price_files_are_read_by_their_own_header(spark):
    files = spark.createDataFrame([(1, "a.csv", PLAIN), (2, "b.csv", PADDED), (3, "c.csv", ""), (4, "d.csv", None),
                                   (5, "e.csv", "DateTime(UTC)\tMapCode\n")], FILES)
    assert found_prices(spot_file_prices(files)) == PRICES
    assert found_prices(spot_file_prices(files.where("false"))) == {}


def test_price_files_land_in_steps_and_one_comes_twice(spark):
    work = tempfile.mkdtemp(prefix="gridmargin-price-files-")

    def land(name, rows):
        spark.createDataFrame(rows, FILES).coalesce(1).write.parquet(f"{work}/landing/{name}")

    run = lambda: S.spot_folder_ingest(spark, "", source=work + "/landing/*", table=work + "/table",
                                       checkpoint=work + "/checkpoint", max_files_per_trigger=1)
    land("one", [(2, "b.csv", PADDED)])
    assert len(found_prices(run())) == 3
    land("two", [(1, "a.csv", PLAIN)])
    land("three", [(2, "b.csv", PADDED)])
    assert found_prices(run()) == PRICES
    assert found_prices(run()) == PRICES


DOMAIN = ("id long, dateTimeUtc string, biddingZoneFrom string, cnecName string, tso string, cnecType string, "
          "fmax double, ram double, aac double, nonRedundant boolean")


def price_study(spark, dk2_price):
    """Hour 0: DK1 meets 70%, DK2 misses it; hour 1: both miss it.  DK1 costs 50 and 60, DK2 ``dk2_price`` and 70."""
    folder = tempfile.mkdtemp(prefix="gridmargin-price-study-")
    rows = [(i, f"2025-01-01 0{hour}:00:00", zone, "line", "DK_TSO", "BRANCH", 100.0, ram, 0.0, True)
            for i, (hour, zone, ram) in enumerate([(0, "DK1", 80.0), (0, "DK2", 10.0), (1, "DK1", 10.0), (1, "DK2", 10.0)])]
    domain = spark.createDataFrame(rows + rows[:1], DOMAIN)
    domain.withColumn("dateTimeUtc", domain["dateTimeUtc"].cast("timestamp")).write.parquet(folder + "/flow_domain.parquet")
    head = "DateTime(UTC)\tMapCode\tPrice[Currency/MWh]\n"
    line = "2025-01-01 0{}:00:00\t{}\t{}\n".format
    texts = [head + line(0, "DK1", "50") + line(1, "DK1", "60"), head + line(0, "DK2", dk2_price) + line(1, "DK2", "70"),
             head + line(0, "SE4", "50")]
    spark.createDataFrame([(i, f"{i}.csv", t) for i, t in enumerate(texts)], FILES).write.parquet(
        folder + "/spot_price_file.parquet")
    return {tuple(r) for r in P.price_convergence_from_files(spark, folder).collect()}


def test_price_convergence_study_from_files(spark):
    # Equal prices at hour 0 in DK1, DK2 and SE4 take that hour from both zones.
    assert price_study(spark, "50,0") == {("DK1", 1, 0, 0.0), ("DK2", 1, 0, 0.0)}
    assert price_study(spark, "51") == {("DK1", 2, 1, 50.0), ("DK2", 2, 0, 0.0)}


HEAD = "Datetime_UTC,criticalBranch_name,tsoOrigin,fMax,ram,fRef,DK1,DK2,SE4,DE_LU,DK1_VL\n"
LINES = ["2026-01-01T00:00:00Z,DK1_GB_EXP,T,1400,1000,100,0,0,0,0,0",
         '2026-01-01T00:00:00Z,"Trafo A, T1 DK1",T,100,60,,0.5,0,0,0,0.3',
         '2026-01-01T00:00:00Z,"Trafo A, T1 DK1",T,100,60,,0.5,0,0,0,0.3',
         "2026-01-01 01:00:00,Line Ø DK2,T,0,5,1,0.1,,x,0,0.1"]


def test_equal_bad_price_lines_stay_apart(spark):
    lines = spark.createDataFrame([("a", 2, "2025-01-01 00:00:00", "DK1", "n/e")] * 2,
                                  "source_file string, line_no long, DateTimeUTC string, MapCode string, PricePerMWh string")
    found = check_spot_lines(lines).collect()
    assert [(r.reason, r.status, r.PricePerMWh) for r in found] == [("bad_price", "quarantine", "n/e")] * 2
