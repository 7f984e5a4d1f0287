"""Maintained tables: date-range refreshes and order-free merges."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from gridmargin.operators.methods import worst_constraint_scores
from gridmargin.operators.reports import compliance_rate, day_of
from gridmargin.operators.scope import study_scope
from gridmargin.plans.domain import (
    LATEST_COLUMNS,
    latest_versions,
    merge_latest,
    read_daily,
    refresh_daily_compliance,
)
from gridmargin.sources import sinks

from .conftest import data_dir


def rows_of(df, columns):
    return sorted(tuple(str(v) for v in r) for r in df.select(*columns).collect())


DAILY = ["biddingZoneFrom", "day", "total_mtus", "compliant_mtus", "pct"]


def full_daily(domain):
    scores = worst_constraint_scores(study_scope(domain), zones=["DK1", "DK2"])
    return compliance_rate(scores, by={"day": day_of()})


def test_refresh_touches_only_its_days(spark):
    domain = spark.read.parquet(os.path.join(data_dir("sf0.01"), "flow_domain.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="gridmargin-daily-"), "daily")
    refresh_daily_compliance(spark, domain, path)
    before = {(r.biddingZoneFrom, str(r.day)): r for r in read_daily(spark, path).collect()}
    days = sorted({d for _, d in before})
    target = days[1]
    # A correction on one day: every margin of that day drops to zero.
    corrected = domain.withColumn(
        "ram", F.when(F.to_date("dateTimeUtc") == F.lit(target).cast("date"), F.lit(0.0))
        .otherwise(F.col("ram"))
    ).withColumn(
        "aac", F.when(F.to_date("dateTimeUtc") == F.lit(target).cast("date"), F.lit(0.0))
        .otherwise(F.col("aac"))
    )
    refresh_daily_compliance(spark, corrected, path, first_day=target, last_day=target)
    after = {(r.biddingZoneFrom, str(r.day)): r for r in read_daily(spark, path).collect()}
    for key, row in before.items():
        if key[1] != target:
            assert after[key] == row
    assert all(after[(z, target)].compliant_mtus == 0 for z, d in after if d == target)
    assert rows_of(read_daily(spark, path), DAILY) == rows_of(full_daily(corrected), DAILY)
    # Running the same refresh again changes nothing.
    refresh_daily_compliance(spark, corrected, path, first_day=target, last_day=target)
    assert rows_of(read_daily(spark, path), DAILY) == rows_of(full_daily(corrected), DAILY)


def test_latest_merge_is_order_free_and_idempotent(spark):
    domain = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flow_domain.parquet")).select(
        *LATEST_COLUMNS
    )
    parts = domain.randomSplit([1.0, 1.0, 1.0], seed=3)
    want = rows_of(latest_versions(domain), LATEST_COLUMNS)
    for order in ((0, 1, 2), (2, 0, 1)):
        path = os.path.join(tempfile.mkdtemp(prefix="gridmargin-latest-"), "latest")
        for i in order:
            merge_latest(spark, parts[i], path)
        merge_latest(spark, parts[order[0]], path)
        assert rows_of(merge_latest(spark, parts[order[1]], path), LATEST_COLUMNS) == want


def test_refresh_replaces_a_day_whose_scores_vanish(spark):
    domain = spark.read.parquet(os.path.join(data_dir("sf0.01"), "flow_domain.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="gridmargin-daily-"), "daily")
    refresh_daily_compliance(spark, domain, path)
    days = sorted({str(r.day) for r in read_daily(spark, path).collect()})
    target = days[-1]
    # A correction withdraws every row of the last day.
    corrected = domain.where(F.to_date("dateTimeUtc") != F.lit(target).cast("date"))
    refresh_daily_compliance(spark, corrected, path, first_day=target, last_day=target)
    assert target not in {str(r.day) for r in read_daily(spark, path).collect()}
    assert rows_of(read_daily(spark, path), DAILY) == rows_of(full_daily(corrected), DAILY)


def test_merge_writes_few_files(spark):
    import glob

    domain = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flow_domain.parquet")).select(
        *LATEST_COLUMNS
    )
    path = os.path.join(tempfile.mkdtemp(prefix="gridmargin-files-"), "latest")
    merge_latest(spark, domain.repartition(8), path)
    assert 1 <= len(glob.glob(os.path.join(path, "source=*", "batch=*", "*.parquet"))) <= 2


def test_full_refresh_removes_a_withdrawn_day(spark):
    domain = spark.read.parquet(os.path.join(data_dir("sf0.01"), "flow_domain.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="gridmargin-daily-"), "daily")
    refresh_daily_compliance(spark, domain, path)
    target = max(str(r.day) for r in read_daily(spark, path).collect())
    corrected = domain.where(F.to_date("dateTimeUtc") != F.lit(target).cast("date"))
    for first_day in (target, None):
        refresh_daily_compliance(spark, corrected, path, first_day=first_day)
        assert rows_of(read_daily(spark, path), DAILY) == rows_of(full_daily(corrected), DAILY)


def test_compacted_table_equals_its_batches(spark):
    domain = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flow_domain.parquet")).select(
        *LATEST_COLUMNS
    )
    work = tempfile.mkdtemp(prefix="gridmargin-compact-")
    for part in domain.randomSplit([1.0, 1.0], seed=5):
        table = merge_latest(spark, part, work + "/old")
    sinks.compact(spark, work + "/old", work + "/new", table.schema, latest_versions)
    new = sinks.read_batches(spark, work + "/new", table.schema)
    assert rows_of(new, LATEST_COLUMNS) == rows_of(latest_versions(domain), LATEST_COLUMNS)
