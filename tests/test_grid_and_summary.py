"""The MTU grid of the coverage report and the load summary of a folder."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from gridmargin.plans.domain import ingest_summary
from gridmargin.plans.profiles import QUARTER_HOUR_FROM, mtu_grid

from .conftest import data_dir


def micros(dt: datetime) -> int:
    return int(dt.timestamp()) * 1_000_000


def test_grid_is_hourly_then_quarter_hourly(spark):
    first = QUARTER_HOUR_FROM - timedelta(hours=3)
    last = QUARTER_HOUR_FROM + timedelta(minutes=45)
    got = sorted(r.mtu.replace(tzinfo=timezone.utc) for r in
                 mtu_grid(spark, micros(first), micros(last)).collect())
    want = [first + timedelta(hours=h) for h in range(3)] + [
        QUARTER_HOUR_FROM + timedelta(minutes=15 * q) for q in range(4)
    ]
    assert got == want


def test_grid_entirely_before_or_after_the_switch(spark):
    first = QUARTER_HOUR_FROM - timedelta(hours=5)
    before = mtu_grid(spark, micros(first), micros(first + timedelta(hours=2))).count()
    after = mtu_grid(spark, micros(QUARTER_HOUR_FROM + timedelta(days=1)),
                     micros(QUARTER_HOUR_FROM + timedelta(days=1, hours=1))).count()
    assert (before, after) == (3, 5)


def test_summary_counts_every_file_of_a_domain_folder(spark):
    source = pq.read_table(os.path.join(data_dir("sf0.001"), "flow_domain.parquet"))
    work = tempfile.mkdtemp(prefix="gridmargin-summary-")
    folder = os.path.join(work, "flow_domain.parquet")
    os.makedirs(folder)
    half = source.num_rows // 2
    pq.write_table(source.slice(0, half), os.path.join(folder, "a.parquet"))
    pq.write_table(source.slice(half), os.path.join(folder, "b.parquet"))
    for name in ("day_ahead_price_raw", "link_domain_raw"):
        pq.write_table(pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet")),
                       os.path.join(work, f"{name}.parquet"))
    rows = {r.table_name: r for r in ingest_summary(spark, work).collect()}
    assert rows["flow_domain"].files == 2
    assert rows["flow_domain"].rows == source.num_rows
    assert rows["flow_domain"].columns == source.num_columns
    assert rows["link_domain_raw"].files == 1


def test_summary_table_shape(spark):
    assert ingest_summary(spark, data_dir("sf0.001")).columns == ["table_name", "files", "rows", "columns"]
