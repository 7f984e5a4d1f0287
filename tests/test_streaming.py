"""Streaming jobs: stopped and restarted part-way, the result equals the batch result.

The input table is cut into several files that land in two steps; the job is
run after the first step (then stops) and again after the second, from the
same checkpoint.  A replayed micro-batch must change nothing.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmargin.operators.methods import worst_constraint_scores
from gridmargin.operators.prices import converged_mtus, parse_spot_prices, spot_price_dedup
from gridmargin.operators.reports import compliance_rate
from gridmargin.operators.scope import study_scope
from gridmargin.plans.domain import DEDUPED_COLUMNS, latest_versions
from gridmargin.streaming import jobs as S
from gridmargin.sources.files import scan_domain
from gridmargin.sources.sinks import read_batches

from .conftest import data_dir


def rows_of(df, columns):
    return sorted(tuple(str(v) for v in r) for r in df.select(*columns).collect())


def split_into_files(source: str, folder: str, parts: int, key: str | None = None) -> list[tuple]:
    """Cut a Parquet table into files (by row ranges, or one file per key value)."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    paths = []
    if key is None:
        size = -(-table.num_rows // parts)
        chunks = [table.slice(i * size, size) for i in range(parts)]
    else:
        values = sorted(set(table.column(key).to_pylist()))
        chunks = [table.filter(pc.equal(table.column(key), v)) for v in values]
    for i in range(len(chunks)):
        paths.append(os.path.join(folder, f"part-{i:03d}.parquet"))
    return list(zip(paths, chunks))


def land(files) -> None:
    for path, chunk in files:
        pq.write_table(chunk, path)


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def run_twice(spark, job, name: str, source_table: str, parts: int, key=None):
    work = tempfile.mkdtemp(prefix="gridmargin-stream-")
    src = os.path.join(work, "landing")
    files = split_into_files(source_table, src, parts, key)
    half = len(files) // 2
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    land(files[:half])
    job(spark, "", source=src, table=table, checkpoint=ckpt, max_files_per_trigger=1)
    land(files[half:])
    return job(spark, "", source=src, table=table, checkpoint=ckpt, max_files_per_trigger=1)


def test_ingest_restart_equals_dedupe(spark, small):
    out = run_twice(spark, S.incremental_flow_domain_ingest, "ingest",
                    os.path.join(small, "flow_domain.parquet"), 5)
    domain = spark.read.parquet(os.path.join(small, "flow_domain.parquet"))
    assert rows_of(out, DEDUPED_COLUMNS) == rows_of(domain.dropDuplicates(["id"]), DEDUPED_COLUMNS)


def test_scores_restart_equals_batch(spark, small):
    out = run_twice(spark, S.streaming_acer_scores, "scores",
                    os.path.join(small, "flow_domain.parquet"), 4)
    domain = spark.read.parquet(os.path.join(small, "flow_domain.parquet"))
    want = worst_constraint_scores(study_scope(domain), zones=["DK1", "DK2"])
    cols = ["dateTimeUtc", "biddingZoneFrom", "cnecName", "worst_cnec", "ratio"]
    assert rows_of(out, cols) == rows_of(want, cols)


def test_rate_restart_equals_batch(spark, small):
    out = run_twice(spark, S.streaming_compliance_rate, "rate",
                    os.path.join(small, "flow_domain.parquet"), 4)
    domain = spark.read.parquet(os.path.join(small, "flow_domain.parquet"))
    want = compliance_rate(worst_constraint_scores(study_scope(domain), zones=["DK1", "DK2"]))
    cols = ["biddingZoneFrom", "total_mtus", "compliant_mtus", "pct"]
    assert rows_of(out, cols) == rows_of(want, cols)


def test_latest_restart_equals_batch(spark, small):
    out = run_twice(spark, S.streaming_latest_domain, "latest",
                    os.path.join(small, "flow_domain.parquet"), 4)
    domain = spark.read.parquet(os.path.join(small, "flow_domain.parquet"))
    cols = ["dateTimeUtc", "tso", "cnecName", "contName", "direction", "id", "ram", "aac",
            "shadowPrice", "publicationTimeUtc"]
    assert rows_of(out, cols) == rows_of(latest_versions(domain), cols)


def test_spot_ingest_restart_equals_parse(spark, small):
    source = os.path.join(small, "day_ahead_price_raw.parquet")
    out = run_twice(spark, S.incremental_spot_price_ingest, "spot", source, 0, key="source_file")
    want = parse_spot_prices(spark.read.parquet(source))
    cols = ["source_file", "line_no", "mtu", "MapCode", "price", "update_time", "sequence"]
    assert rows_of(out, cols) == rows_of(want, cols)


def test_price_convergence_restart_equals_batch(spark, small):
    source = os.path.join(small, "day_ahead_price_raw.parquet")
    out = run_twice(spark, S.streaming_price_convergence, "conv", source, 0, key="source_file")
    want = converged_mtus(spot_price_dedup(parse_spot_prices(spark.read.parquet(source))))
    assert rows_of(out, ["assessed_zone", "mtu"]) == rows_of(want, ["assessed_zone", "mtu"])


def scores_handler(spark, table):
    """Adds the scores of a batch's domain files to ``table``."""
    return S.batch_adder(spark, table, lambda files: S._scored_domain(scan_domain(spark, files)),
                         S.lowest_scores, lambda: "test")


def current_scores(spark, table):
    schema = spark.read.parquet(table + "/source=test/batch=0").schema
    return S.lowest_scores(read_batches(spark, table, schema))


def test_replayed_batch_changes_nothing(spark, small):
    table = os.path.join(tempfile.mkdtemp(prefix="gridmargin-replay-"), "scores")
    batch = spark.createDataFrame([(os.path.join(small, "flow_domain.parquet"),)], "path string")
    cols = ["dateTimeUtc", "biddingZoneFrom", "ratio", "id"]
    scores_handler(spark, table)(batch, 0)
    first = rows_of(current_scores(spark, table), cols)
    for number in (0, 1):
        scores_handler(spark, table)(batch, number)
        assert first and rows_of(current_scores(spark, table), cols) == first


def test_late_worse_row_replaces_score(spark):
    work = tempfile.mkdtemp(prefix="gridmargin-late-")
    cols = ("id long, dateTimeUtc string, biddingZoneFrom string, cnecName string, tso string, "
            "cnecType string, fmax double, ram double, aac double")
    for number, (name, ram) in enumerate([("A", 90.0), ("B", 10.0)]):
        spark.createDataFrame(
            [(number, "2025-01-01 00:00:00", "DK1", name, "DK_TSO", "BRANCH", 100.0, ram, 0.0)], cols
        ).withColumn("dateTimeUtc", F.col("dateTimeUtc").cast("timestamp")).write.parquet(f"{work}/{name}")
        scores_handler(spark, work + "/scores")(spark.createDataFrame([(f"{work}/{name}",)], "path string"), number)
    rows = current_scores(spark, work + "/scores").collect()
    assert [(r.worst_cnec, r.ratio) for r in rows] == [("B", 0.1)]


def test_stop_while_writing_loses_no_earlier_rows(spark, small, monkeypatch):
    work = tempfile.mkdtemp(prefix="gridmargin-stop-")
    files = split_into_files(os.path.join(small, "flow_domain.parquet"), work + "/landing", 3)
    run = lambda: S.incremental_flow_domain_ingest(
        spark, "", source=work + "/landing", table=work + "/table", checkpoint=work + "/checkpoint",
        max_files_per_trigger=1)
    land(files[:1])
    before = run().count()
    land(files[1:])
    real = S.add_batch

    def stops(rows, path, source=None, number=0):
        real(rows, path, source, number)
        raise RuntimeError("stopped after the write, before the batch was recorded")

    monkeypatch.setattr(S, "add_batch", stops)
    with pytest.raises(Exception, match="stopped after the write"):
        run()
    monkeypatch.undo()
    domain = spark.read.parquet(os.path.join(small, "flow_domain.parquet"))
    out = run()
    assert out.count() > before
    assert rows_of(out, DEDUPED_COLUMNS) == rows_of(domain.dropDuplicates(["id"]), DEDUPED_COLUMNS)


def test_first_file_without_rows_in_scope(spark, small):
    work = tempfile.mkdtemp(prefix="gridmargin-scope-")
    domain = spark.read.parquet(os.path.join(small, "flow_domain.parquet"))
    domain.where("tso <> 'DK_TSO'").coalesce(1).write.parquet(work + "/landing")
    for job in (S.streaming_acer_scores, S.streaming_compliance_rate):
        name = work + "/" + job.__name__
        out = job(spark, "", source=work + "/landing", table=name, checkpoint=name + "-checkpoint")
        assert out.count() == 0


def test_files_with_other_columns_and_types(spark, small):
    work = tempfile.mkdtemp(prefix="gridmargin-drift-")
    domain = spark.read.parquet(os.path.join(small, "flow_domain.parquet"))
    old, new = domain.where("id % 2 = 0"), domain.where("id % 2 = 1")
    os.makedirs(work + "/landing")
    old = old.drop("shadowPrice").withColumn("fmax", F.col("fmax").cast("long"))
    for name, rows in (("a", old), ("b", new)):
        pq.write_table(rows.toArrow(), f"{work}/landing/{name}.parquet", coerce_timestamps="us")
    out = S.incremental_flow_domain_ingest(spark, "", source=work + "/landing", table=work + "/table",
                                           checkpoint=work + "/checkpoint", max_files_per_trigger=1)
    want = old.unionByName(new, allowMissingColumns=True).dropDuplicates(["id"])
    assert rows_of(out, DEDUPED_COLUMNS) == rows_of(want, DEDUPED_COLUMNS)


def test_spot_text_files_land_in_steps(spark):
    # The price files below are made up for the test.
    work = tempfile.mkdtemp(prefix="gridmargin-spot-files-")
    landing, table, ckpt = (os.path.join(work, n) for n in ("landing", "table", "checkpoint"))
    os.makedirs(landing)

    def write(name, lines):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")

    write("p_00.csv", ["DateTimeUTC\tMapCode\tPricePerMWh",
                       "2025-01-01 00:00:00.000\tDK1\t50,5", "2025-01-01 00:00:00.000\tDK2\t50.5"])
    first = S.incremental_spot_file_ingest(spark, landing, table, ckpt, max_files_per_trigger=1)
    assert first.count() == 2
    write("p_01.csv", [" PricePerMWh\tMapCode \tDateTimeUTC",
                       "30\tDK1\t2025-01-01 01:00:00.000", "n/e\tDK2\t2025-01-01 01:00:00.000"])
    write("notes.txt", ["not a price file"])
    out = S.incremental_spot_file_ingest(spark, landing, table, ckpt, max_files_per_trigger=1)
    rows = {(r.source_file, r.line_no): (r.MapCode, r.price) for r in out.collect()}
    assert rows == {("p_00.csv", 2): ("DK1", 50.5), ("p_00.csv", 3): ("DK2", 50.5),
                    ("p_01.csv", 2): ("DK1", 30.0), ("p_01.csv", 3): ("DK2", None)}


def test_whole_numbers_then_doubles_over_a_restart(spark, small):
    work = tempfile.mkdtemp(prefix="gridmargin-widening-")
    domain = spark.read.parquet(os.path.join(small, "flow_domain.parquet"))
    whole = domain.where("id % 2 = 0").withColumn("ram", F.col("ram").cast("long"))
    os.makedirs(work + "/landing")
    for job in (S.incremental_flow_domain_ingest, S.streaming_latest_domain):
        name = work + "/" + job.__name__
        run = lambda: job(spark, "", source=work + "/landing", table=name, checkpoint=name + "-checkpoint")
        pq.write_table(whole.toArrow(), work + "/landing/a.parquet", coerce_timestamps="us")
        assert dict(run().dtypes)["ram"] == "double"
        pq.write_table(domain.where("id % 2 = 1").toArrow(), work + "/landing/b.parquet", coerce_timestamps="us")
        want = domain.dropDuplicates(["id"]) if job is S.incremental_flow_domain_ingest else latest_versions(domain)
        out = run()
        assert rows_of(out, out.columns) == rows_of(want, out.columns)


def test_drifting_files_give_one_table_in_any_order(spark, small):
    periods = [pq.read_table(os.path.join(small, f"{name}.parquet")) for name in S.DOMAIN_PERIODS]
    want = None
    for order in ((0, 1, 2), (2, 0, 1)):
        work = tempfile.mkdtemp(prefix="gridmargin-periods-")
        os.makedirs(work + "/landing")
        for i in order:  # one by one, with a restart after each
            pq.write_table(periods[i], f"{work}/landing/{i}.parquet")
            out = S.flow_domain_drift_ingest(spark, "", source=work + "/landing", table=work + "/table",
                                             checkpoint=work + "/checkpoint")
        assert out.count() == sum(p.num_rows for p in periods)
        types = dict(out.dtypes)
        assert (types["fmax"], types["shadowPrice"], types["iva"]) == ("double",) * 3
        got = rows_of(out, sorted(out.columns))
        want = want or (types, got)
        assert (types, got) == want


def test_ingest_without_files_fails(spark):
    with pytest.raises(FileNotFoundError):
        S.flow_domain_drift_ingest(spark, "", source=tempfile.mkdtemp(prefix="gridmargin-empty-"))
