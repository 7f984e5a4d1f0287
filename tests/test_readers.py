"""Round trips through the file readers, with drifting and reordered files.

The files are written by the tests; their contents are made up.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridmargin.sources.files import scan_domain, scan_link_csv, scan_spot_folder


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="gridmargin-readers-")


def write_text(path: str, lines: list[str]) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_spot_folder_aligns_by_header_name(spark):
    folder = new_dir()
    write_text(os.path.join(folder, "prices_a.csv"), [
        "DateTimeUTC\tMapCode\tPricePerMWh",
        "2025-01-01 00:00:00.000\tDK1\t50,5",
        "2025-01-01 00:00:00.000\t DK2\t50.5",
    ])
    write_text(os.path.join(folder, "prices_b.csv"), [
        " PricePerMWh \t DateTimeUTC\tMapCode \tSequence",
        "30\t2025-01-01 01:00:00.000\tDK1\t2",
    ])
    write_text(os.path.join(folder, "notes.txt"), ["not a price file"])
    raw = scan_spot_folder(spark, folder)
    rows = {(r.source_file, r.line_no): r.asDict() for r in raw.collect()}
    assert set(rows) == {("prices_a.csv", 2), ("prices_a.csv", 3), ("prices_b.csv", 2)}
    b = rows[("prices_b.csv", 2)]
    assert (b["DateTimeUTC"], b["MapCode"], b["PricePerMWh"], b["Sequence"]) == (
        "2025-01-01 01:00:00.000", "DK1", "30", "2")
    assert rows[("prices_a.csv", 3)]["MapCode"] == " DK2"
    assert rows[("prices_a.csv", 2)]["Sequence"] is None


def test_spot_line_numbers_survive_file_splits(spark):
    folder = new_dir()
    n = 3000
    write_text(os.path.join(folder, "big.csv"), ["DateTimeUTC\tMapCode\tPricePerMWh"] + [
        f"2025-01-01 00:00:00.000\tZ{i:05d}\t{i}" for i in range(n)
    ])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = scan_spot_folder(spark, folder)
        assert raw.rdd.getNumPartitions() > 1
        pairs = sorted((r.line_no, r.PricePerMWh) for r in raw.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert pairs == sorted((i + 2, str(i)) for i in range(n))


def test_spot_folder_without_files_fails(spark):
    folder = new_dir()
    write_text(os.path.join(folder, "readme.txt"), ["nothing here"])
    with pytest.raises(FileNotFoundError):
        scan_spot_folder(spark, folder)


def test_domain_folder_aligns_and_widens(spark):
    folder = new_dir()
    pq.write_table(pa.table({"id": pa.array([1, 2], pa.int64()),
                             "ram": pa.array([1.5, 2.5], pa.float64()),
                             "imax": pa.array([9.0, 9.0], pa.float64())}),
                   os.path.join(folder, "part-1.parquet"))
    pq.write_table(pa.table({"ram": pa.array([7, 8], pa.int64()),
                             "id": pa.array([3, 4], pa.int64()),
                             "frm": pa.array([0.5, 0.5], pa.float64())}),
                   os.path.join(folder, "part-2.parquet"))
    write_text(os.path.join(folder, "_notes.txt"), ["stray file"])
    domain = scan_domain(spark, folder)
    assert dict(domain.dtypes)["ram"] == "double"
    rows = {r.id: r.asDict() for r in domain.collect()}
    assert rows[3]["ram"] == 7.0 and rows[3]["imax"] is None
    assert rows[1]["frm"] is None and rows[1]["ram"] == 1.5
    assert domain.count() == 4


def test_domain_folder_without_parquet_fails(spark):
    folder = new_dir()
    write_text(os.path.join(folder, "x.txt"), ["x"])
    with pytest.raises(FileNotFoundError):
        scan_domain(spark, folder)


def test_link_csv_types(spark):
    folder = new_dir()
    path = os.path.join(folder, "link.csv")
    write_text(path, [
        "id,Datetime_UTC,criticalBranch_name,tsoOrigin,fMax,ram,fRef,DK1,DK1_VL",
        "1,2025-01-01T00:00:00Z,DK1_GB_EXP,T,1000,1000,400,0,0",
        "2,2025-01-01 00:00:00,X DK1,T,1000,600,bad,0.5,0.25",
    ])
    link = scan_link_csv(spark, path)
    types = dict(link.dtypes)
    assert types["id"] == "bigint" and types["fMax"] == "double" and types["Datetime_UTC"] == "string"
    rows = {r.id: r for r in link.collect()}
    assert rows[2].fRef is None and rows[2].DK1 == 0.5


def test_single_spot_file(spark):
    folder = new_dir()
    path = os.path.join(folder, "one.csv")
    write_text(path, ["MapCode\tDateTimeUTC\tPricePerMWh", "DK1\t2025-01-01 00:00:00.000\t1"])
    rows = scan_spot_folder(spark, path).collect()
    assert [(r.source_file, r.line_no, r.MapCode) for r in rows] == [("one.csv", 2, "DK1")]


def test_domain_with_nanosecond_timestamps(spark):
    import pandas as pd

    folder = new_dir()
    # Made-up rows; the first timestamp carries nanoseconds, which Spark truncates to microseconds.
    stamps = [pd.Timestamp("2025-01-01 00:00:00.000001999", tz="UTC"), pd.Timestamp("2025-01-01 01:00", tz="UTC")]
    pq.write_table(pa.table({"id": pa.array([1, 2], pa.int64()),
                             "dateTimeUtc": pa.array(stamps, pa.timestamp("ns", tz="UTC"))}),
                   os.path.join(folder, "nanos.parquet"), coerce_timestamps=None, version="2.6")
    old = spark.conf.get("spark.sql.legacy.parquet.nanosAsLong", "false")
    try:
        domain = scan_domain(spark, folder)
        assert dict(domain.dtypes)["dateTimeUtc"] == "timestamp"
        got = sorted((r.id, r.dateTimeUtc) for r in domain.collect())
    finally:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", old)
    assert got[0][1].microsecond == 1 and got[1][1].hour == 1
    assert dict(domain.dtypes)["id"] == "bigint"
