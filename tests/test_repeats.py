"""Rows that share a key are found without moving the others."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridmargin.operators.repeats import split_shared
from gridmargin.plans.domain import dedupe_records, latest_versions
from gridmargin.sources import files, sinks

ROWS = [(i, f"k{i}") for i in range(1000)] + [(i, f"k{i}") for i in range(0, 1000, 7)] + [(None, None), (None, "k")]


def test_each_row_is_in_one_part_and_shared_keys_in_the_second(spark):
    rows = spark.createDataFrame(ROWS, "id long, name string")
    alone, several = ([tuple(r) for r in part.collect()] for part in split_shared(rows, ["id"]))
    assert Counter(alone + several) == Counter(ROWS)
    assert Counter(several) == Counter(r for r in ROWS if r[0] is None or r[0] % 7 == 0)


def test_a_condition_picks_the_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", None)], "name string, id long")
    _, several = split_shared(rows, ["name"], F.min("id") < F.max("id"))
    assert {tuple(r) for r in several.collect()} == {("b", 1), ("b", 2)}


@pytest.mark.parametrize("full", [64 * 16, 1 << 27])
def test_a_full_filter_costs_no_row(spark, monkeypatch, full):
    monkeypatch.setattr("gridmargin.operators.repeats.FILTER_BITS", full)
    rows = spark.createDataFrame(ROWS, "id long, name string")
    assert {r.id for r in dedupe_records(rows).collect()} == {*range(1000), None}
    assert dedupe_records(rows).count() == 1001


def shuffled_columns(df):
    """First columns by which the executed plan deals out rows."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan.partition("Initial Plan")[0])


def test_versions_are_found_through_a_filter_of_keys(spark):
    columns = "dateTimeUtc timestamp, tso string, cnecName string, contName string, direction string, id long, " \
              "publicationTimeUtc timestamp, ram double"
    rows = spark.sql("SELECT timestamp'2025-01-01' + make_dt_interval(0, id) AS dateTimeUtc, 't' AS tso, 'c' AS cnecName, "
                     "'n' AS contName, 'd' AS direction, id, timestamp'2024-12-31' AS publicationTimeUtc, 1D AS ram "
                     "FROM range(500)").to(spark.createDataFrame([], columns).schema)
    again = rows.where("id < 5").withColumns({"id": F.col("id") + 1000, "ram": F.lit(2.0)})
    latest = latest_versions(rows.unionByName(again))
    assert "_block" in shuffled_columns(latest)
    assert latest.count() == 500
    assert {r.id for r in latest.where("ram = 2").collect()} == set(range(1000, 1005))


def test_tables_are_written_without_a_shuffle(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 4).selectExpr("id", "if(id % 10 = 0, 'quarantine', 'clean') AS status")
    parted = files.write_table(rows, str(tmp_path / "parted"), ["status"])
    sinks.add_batch(rows, str(tmp_path / "batches"))
    assert parted.groupBy("status").count().orderBy("status").collect() == [("clean", 900), ("quarantine", 100)]
    # Each of the four tasks wrote its own rows.
    assert len(list(tmp_path.glob("parted/status=clean/*.parquet"))) == 4
    assert len(list(tmp_path.glob("batches/source=*/batch=0/*.parquet"))) == 4
