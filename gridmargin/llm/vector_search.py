"""Exact top-k search by inner product with MaxScore pruning.

Each dimension of a query is a term whose postings are the candidates'
values in that dimension.  Within a shard of candidates the largest
contribution of every term is known.  Terms are taken in descending order of
that bound; once the terms left over could not lift a candidate past the
query's k-th score so far, they are non-essential: they are looked up only
for candidates that are still competitive.  The best k of all shards are
merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EXACT = 2 ** 53  # whole numbers below this are exact in floating point
_STEP = 16  # terms scored between two looks at the bounds


def shard_top_k(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, ids: np.ndarray,
                k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its place, the ids and the scores of its best k in one shard.

    A query's own id is no candidate.  Ties go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    ids, shard = ids[order], shard[order]
    high, low = shard.max(axis=0), shard.min(axis=0)
    largest = np.abs(queries).max(axis=0).astype(float) @ np.abs(shard).max(axis=0).astype(float)
    kind = np.float64 if largest < _EXACT else np.int64
    postings = np.ascontiguousarray(shard.T.astype(kind))
    queries = queries.astype(kind)
    for i, query in enumerate(queries):
        bound = np.maximum(query * high, query * low)
        spread = bound - np.minimum(query * high, query * low)
        terms = np.argsort(-spread, kind="stable")
        rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)
        alive = np.flatnonzero(ids != query_ids[i])
        # Full scores of a few candidates give the first threshold.
        first = alive[:: max(1, len(alive) // 64)]
        threshold = -np.inf
        if len(first) >= k:
            threshold = np.partition(query @ postings[:, first], len(first) - k)[len(first) - k]
        score = np.zeros(len(alive), kind)
        for lo in range(0, len(terms), _STEP):
            some = terms[lo:lo + _STEP]
            if len(alive) == len(ids) or lo == 0:
                score += (query[some] @ postings[some])[alive]
            else:
                score += query[some] @ postings[np.ix_(some, alive)]
            keep = score + rest[min(lo + _STEP, len(terms))] >= threshold
            alive, score = alive[keep], score[keep]
        best = np.lexsort((alive, -score))[:k]
        yield i, ids[alive[best]], score[best]


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Rows (vec_id, values) as blocks of equally long vectors: ids and values packed as int64."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def flush(size: int) -> pa.RecordBatch:
        ids, values = (np.concatenate(x) for x in zip(*held.pop(size)))
        return pa.RecordBatch.from_arrays(
            [pa.array([size], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
             pa.array([values.tobytes()], pa.binary())], ["size", "ids", "vectors"])

    for batch in batches:
        ids, values = batch.column("vec_id").to_numpy(), batch.column("values")
        sizes = np.diff(values.offsets.to_numpy())
        flat = values.flatten().to_numpy()
        for size in np.unique(sizes).tolist():
            here = sizes == size
            part = flat[np.repeat(here, sizes)].reshape(-1, size)
            for lo in range(0, len(part), rows):
                held.setdefault(size, []).append((ids[here][lo:lo + rows], part[lo:lo + rows]))
                if sum(len(x) for x, _ in held[size]) >= rows:
                    yield flush(size)
    for size in list(held):
        yield flush(size)


def quantised(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Rows (vec_id, values) with floor(scale * component).

    Vectors that are null, empty or hold null or non-finite components are
    left out, and so are rows without an id.  An id that occurs repeatedly
    counts once, with the greatest of its vectors in array order.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
            .select(F.col("vec_id").cast("long"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("values"))
            .groupBy("vec_id").agg(F.max("values").alias("values")))


def meet(candidates: DataFrame, queries: DataFrame, buckets: int) -> DataFrame:
    """Every block of candidates with every block of queries of the same vector length.

    Candidate blocks are dealt over numbered buckets and each block of queries
    goes to all of them, so that vectors of one length keep many tasks busy.
    The copies are never broadcast: Spark would judge them by the size of one.
    """
    return (candidates.withColumn("bucket", F.pmod(F.xxhash64("ids"), F.lit(buckets)).cast("int"))
            .join(queries.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).hint("merge"),
                  ["size", "bucket"]).drop("bucket"))


def top_k(vectors: DataFrame, is_query: str, k: int = 5, block_rows: int = 8192, buckets: int = 64) -> DataFrame:
    """Each query's ``k`` best candidates by inner product, out of all other rows.

    ``vectors`` has ``vec_id`` and whole-number ``values``; ``is_query`` is
    the condition that picks the queries.  Only vectors of equal length are
    compared.  Blocks of queries meet blocks of candidates, never single rows,
    in up to ``buckets`` tasks for each length.  An empty table gives no rows.
    """
    as_blocks = lambda df: df.mapInArrow(lambda b: _blocks(b, block_rows), "size int, ids binary, vectors binary")
    queries = as_blocks(vectors.where(is_query)).toDF("size", "query_ids", "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name: np.frombuffer(row[name], np.int64)
                own, ids = read("query_ids"), read("ids")
                found = list(shard_top_k(read("queries").reshape(len(own), -1), own,
                                         read("vectors").reshape(len(ids), -1), ids, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, [len(f[1]) for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[2] for f in found]).astype(np.int64), pa.int64())],
                    ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (meet(as_blocks(vectors), queries, buckets)
            .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
