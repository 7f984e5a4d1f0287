"""Exact vector search against brute force, and derived records of archived pages."""

from __future__ import annotations

import gzip
import json
import zlib

import numpy as np
import pytest

from gridmargin.llm import vector_search
from gridmargin.llm.warc_derivatives import build_derivatives, derive, digest


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(300, 24)).round(1)
    values[50:60] = values[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 24), (303, [float("inf")] * 24), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.top_k(vector_search.quantised(table), "vec_id % 50 = 0", k=5, block_rows=64)
    whole = np.floor(values * 256).astype(int)
    want = set()
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want


def test_derived_records_refer_to_their_response(spark):
    # A made-up page.
    page = b"<html><head><title>A &amp; B</title></head><body><p>One</p><script>x</script><p>Two <a href='/c'>c</a>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    rows = spark.createDataFrame([("<urn:x:1>", "http://a.example/", "2026-01-01T00:00:00Z", block, 1),
                                  (None, None, None, None, 2)],
                                 "record_id string, target_uri string, date string, block binary, record int")
    found = build_derivatives(rows).collect()
    assert len(found) == 4
    first = {r.record_type: r for r in found if r.refers_to == "<urn:x:1>"}
    head, _, body = bytes(first["conversion"].record).partition(b"\r\n\r\n")
    assert body == b"One\nTwo c\r\n\r\n" and b"WARC-Refers-To: <urn:x:1>" in head
    about = json.loads(bytes(first["metadata"].record).partition(b"\r\n\r\n")[2])
    assert about["title"] == "A & B" and about["links"] == ["/c"]
    assert about["payload-digest"] == digest(page) == first["conversion"].source_payload_digest
    assert about["http-headers"] == [["Content-Type", "text/html"]]


PAGE = "<title>Größe</title><p>Ein Satz mit Umlauten: äöü".encode()  # a made-up page


def chunked(body: bytes, size: int = 7) -> bytes:
    parts = [body[i:i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


@pytest.mark.parametrize("headers, body", [
    ("Content-Encoding: gzip", gzip.compress(PAGE)),
    ("Content-Encoding: gzip", gzip.compress(PAGE[:20]) + gzip.compress(PAGE[20:])),
    ("Content-Encoding: gzip", PAGE),  # unpacked by the archive
    ("Content-Encoding: deflate", zlib.compress(PAGE)),
    ("Content-Encoding: deflate", zlib.compress(PAGE, wbits=-15)),
    ("Transfer-Encoding: chunked", chunked(PAGE)),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: GZIP", chunked(gzip.compress(PAGE))),
])
def test_packed_bodies_give_their_text_and_repeated_headers_stay(headers, body):
    head = f"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n{headers}\r\n\r\n"
    about, text = derive("<urn:x:1>", None, None, head.encode() + body)
    assert "Ein Satz mit Umlauten: äöü".encode() in text["record"]
    about = json.loads(about["record"].partition(b"\r\n\r\n")[2])
    assert about["http-headers"][:2] == [["Set-Cookie", "a=1"], ["Set-Cookie", "b=2"]]


def test_unknown_encodings_give_no_text_and_missing_ids_differ():
    head = b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n"
    assert derive("<urn:x:1>", None, None, head + b"\x8b\x02")[1]["record"].endswith(b"\r\n\r\n\r\n\r\n")
    ids = {r["record_id"] for block in (b"a", b"b") for r in derive(None, "http://a.example/", None, block)}
    assert len(ids) == 4


def test_vectors_of_one_length_are_searched_in_several_tasks(spark):
    blocks = spark.createDataFrame([(4, bytes([i])) for i in range(40)], "size int, ids binary")
    queries = spark.createDataFrame([(4, b"q"), (5, b"r")], "size int, query_ids binary")
    met = vector_search.meet(blocks, queries.hint("shuffle_hash"), 16)
    assert met.count() == 40
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(size" in plan and "bucket" in plan.split("hashpartitioning(size")[1][:40]


def test_copies_of_queries_are_not_broadcast(spark):
    vectors = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(200)], "vec_id long, embedding array<double>")
    found = vector_search.top_k(vector_search.quantised(vectors), "vec_id % 50 = 0")
    assert len(found.collect()) == 20
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_empty_tables_give_no_rows(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_k(vector_search.quantised(vectors), "vec_id % 50 = 0").count() == 0
    rows = spark.createDataFrame([], "record_id string, target_uri string, date string, block binary")
    assert build_derivatives(rows).count() == 0
