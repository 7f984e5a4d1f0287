"""Removal of passages that earlier documents already hold.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id.  Finding those strings means sorting all suffixes
of all texts by their first ``LENGTH`` bytes.  That order is built one bucket
of suffixes at a time, so that memory and disk hold only a fraction of it.

A sample of positions covers the texts: any two equal strings of that length
contain a sampled position at the same offset, because the sample depends only
on the bytes around it.  A suffix is filed under its sampled position's rank,
so equal strings meet there, and only those of a rank that occurs in several
documents are sorted themselves.

A group of copies may hold any share of the table.  Copies within one part of
the table are settled before the shuffle, and a rank with too many rows is
sorted in runs whose first strings are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmargin.llm.staging import stage, text_bytes

LENGTH = 50
RANKED = 25  # bytes a sampled position stands for
CHOICE = LENGTH - RANKED + 1  # positions in a string that can be its sample
_PART = 1 << 19  # bytes worked on at once
_STEP = 1 << 14  # positions ranked at once

_BYTE_CODES = np.random.default_rng(50).integers(1, 2 ** 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _ranks(flat: np.ndarray, length: int = RANKED) -> np.ndarray:
    """A 64-bit rank of the ``length`` bytes from every position on."""
    out, size, power, power_size = None, 0, _BYTE_CODES[flat], 1
    while True:
        if length & power_size:
            if out is None:
                out = power
            else:
                n = len(power) - size
                out = out[:n] * np.uint64(pow(_BASE, power_size, 2 ** 64))
                out += power[size:]
            size += power_size
        if size == length:
            break
        longer = power[:-power_size] * np.uint64(pow(_BASE, power_size, 2 ** 64))
        longer += power[power_size:]
        power, power_size = longer, 2 * power_size
    out = out ^ (out >> np.uint64(31))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    return out


def _lowest(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``LENGTH`` bytes its lowest-ranked position, and the rank of every position.

    Worked out in steps that stay in the processor's cache.
    """
    n = len(flat) - LENGTH + 1
    at, ranks = np.empty(n, np.int32), np.empty(n + CHOICE - 1, np.uint64)
    places, half = np.arange(min(n, _STEP) + CHOICE - 1, dtype=np.uint64), np.uint64(32)
    for lo in range(0, n, _STEP):
        hi = min(lo + _STEP, n)
        rank = _ranks(flat[lo:hi + LENGTH - 1])
        ranks[lo:lo + len(rank)] = rank
        # The upper half of the rank decides, then the place; both in one number.
        rank >>= half
        rank <<= half
        rank |= places[:len(rank)]
        width = 1
        while width < CHOICE:
            step = min(width, CHOICE - width)
            rank = np.minimum(rank[:-step], rank[step:])
            width += step
        at[lo:hi] = rank.astype(np.uint32)
        at[lo:hi] += lo
    return at, ranks


def sample(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sampled positions of texts, each with the strings filed under it.

    Returns text, first and last start of those strings, the position itself
    and its rank.  A string belongs to the lowest-ranked position in it, the
    leftmost of equal ones.
    """
    if len(flat) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(4)) + (np.empty(0, np.uint64),)
    at, rank = _lowest(flat)
    # A new stretch begins with every text and where its last whole string has begun.
    new = np.append(True, at[1:] != at[:-1])
    for edge in (offsets[:-1], np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])):
        new[edge[edge < len(new)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    text = np.searchsorted(offsets, first, "right") - 1
    whole = first + LENGTH <= offsets[text + 1]
    text, first, last = text[whole], first[whole], last[whole]
    position = at[first].astype(np.int64)
    return text, first, last, position, rank[position]


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _held_before(flat: np.ndarray, ids: np.ndarray, first: np.ndarray, last: np.ndarray, before: np.ndarray,
                 rank: np.ndarray) -> np.ndarray:
    """Rows whose bytes a row with a smaller id holds too, as far as the first row of their kind shows it."""
    again = np.zeros(len(ids), bool)
    # Few ranks occur twice in a part; only those are sorted in full.
    order = np.argsort(rank)
    same = rank[order[1:]] == rank[order[:-1]]
    some = order[np.append(same, False) | np.append(False, same)] if len(ids) > 1 else order[:0]
    if not len(some):
        return again
    order = some[np.lexsort((ids[some], (last - first)[some], before[some], rank[some]))]
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(x[order]) != 0 for x in (last - first, before, rank.view(np.int64))], axis=0)
    head = order[new][np.cumsum(new) - 1]
    later = ids[order] > ids[head]
    row, head = order[later], head[later]
    if len(row):
        sizes = (last - first)[row] + LENGTH
        differs = flat[_runs(first[row], sizes)] != flat[_runs(first[head], sizes)]
        again[row] = ~np.logical_or.reduceat(differs, np.cumsum(sizes) - sizes)
    return again


def _bucket(block: int, blocks: int):
    """Strings of one bucket as rows (rank, doc_id, text_key, first, known, bytes).

    Where an earlier document of the same part of the table holds a row's
    bytes, the answer is known: the row goes on without bytes, ``known``
    being their number; it is 0 in other rows.  So a passage that very many documents share meets
    itself once per part, not once per document.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = text_bytes(batch.column("text"))
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
            lo = 0
            while lo < len(ids):
                hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + _PART, "right")) - 1)
                part, own = flat[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
                text, first, last, position, rank = sample(part, own)
                here = rank % np.uint64(blocks) == block
                text, first, last, position, rank = (x[here] for x in (text, first, last, position, rank))
                doc, sizes = ids[lo:hi][text], last - first + LENGTH
                known = _held_before(part, doc, first, last, position - first, rank)
                held = part[_runs(first[~known], sizes[~known])]
                ends = np.append(0, np.cumsum(np.where(known, 0, sizes))).astype(np.int32)
                # Known answers are dealt out by document, as their ranks may be very frequent.
                place = np.where(known, doc * np.int64(_BASE >> 1), rank.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), pa.array(doc), pa.array(keys[lo:hi][text]), pa.array(first - own[text]),
                     pa.array(np.where(known, sizes, 0).astype(np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(held)])],
                    ["rank", "doc_id", "text_key", "first", "known", "bytes"])
                lo = hi

    return emit


def _stretches(ids, keys, start, end, content=None) -> pa.RecordBatch:
    content = pa.nulls(len(ids), pa.binary()) if content is None else pa.array(content, pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(x, pa.int64()) for x in (ids, keys, start, end)] + [content],
        ["doc_id", "text_key", "start", "end", "content"])


def _groups(flat: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the strings of ``LENGTH`` bytes at ``start`` with equal ones together, and where each group begins."""
    strings = np.lib.stride_tricks.sliding_window_view(flat, LENGTH)
    key = _ranks(flat, LENGTH)[start]
    order = np.argsort(key)
    new = np.append(True, np.diff(key[order]) != 0)
    again = np.flatnonzero(~new)
    # Equal keys stand for equal strings; should two strings ever share one, the strings are sorted instead.
    if np.any(strings[start[order[again]]] != strings[start[order[again - 1]]]):
        key = np.unique(strings[start], axis=0, return_inverse=True)[1].reshape(-1)
        order = np.argsort(key)
        new = np.append(True, np.diff(key[order]) != 0)
    return order, new


def _repeated(table: pa.Table, unfinished: int | None) -> Iterator[pa.RecordBatch]:
    """Stretches of strings that also start in a document with a smaller id.

    Rows of the rank ``unfinished`` are not all in ``table``.  Their strings
    without an earlier document here are returned with their bytes as
    ``content``, to be compared with those of the other rows.
    """
    rank, ids, keys, first = (table.column(c).to_numpy() for c in ("rank", "doc_id", "text_key", "first"))
    held = table.column("bytes").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(held.buffers()[1], np.int64)[held.offset:held.offset + len(held) + 1]
    flat = np.frombuffer(held.buffers()[2], np.uint8)
    open_rows = np.zeros(len(ids), bool) if unfinished is None else rank == unfinished
    counts = np.diff(offsets) - LENGTH + 1
    row = np.repeat(np.arange(len(ids)), counts)
    start = _runs(offsets[:-1], counts)
    order, new = _groups(flat, start)
    own = ids[row[order]]
    least = np.minimum.reduceat(own, np.flatnonzero(new))[np.cumsum(new) - 1]
    again = np.zeros(len(order), bool)
    again[order] = own > least
    # Neighbouring strings of a row become one stretch.
    found = np.flatnonzero(again)
    cut = np.flatnonzero((np.diff(found) > 1) | (np.diff(row[found]) > 0)) + 1
    a, b = found[np.append(0, cut)[:len(found)]], found[np.append(cut, len(found))[:len(found)] - 1]
    shift = first - offsets[:-1]
    yield _stretches(ids[row[a]], keys[row[a]], start[a] + shift[row[a]], start[b] + shift[row[a]] + LENGTH)
    still = np.flatnonzero(~again & open_rows[row])
    if len(still):
        at, own = start[still], row[still]
        yield _stretches(ids[own], keys[own], at + shift[own], at + shift[own] + LENGTH,
                         [flat[i:i + LENGTH].tobytes() for i in at.tolist()])


def _sort_bucket(at_once: int):
    """Find repeated strings in rows that come ordered by rank, about ``at_once`` of them at a time."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        unfinished = None  # a rank with more rows than are sorted at once

        def sort(table: pa.Table) -> Iterator[pa.RecordBatch]:
            """Sort the rows whose rank occurs in several documents."""
            rank, ids = table.column("rank").to_numpy(), table.column("doc_id").to_numpy()
            cuts = np.append(0, np.flatnonzero(rank[1:] != rank[:-1]) + 1)
            several = np.minimum.reduceat(ids, cuts) != np.maximum.reduceat(ids, cuts)
            if unfinished is not None:
                several |= rank[cuts] == unfinished
            table = table.filter(pa.array(np.repeat(several, np.diff(np.append(cuts, len(rank))))))
            if table.num_rows:
                yield from _repeated(table, unfinished)

        for batch in batches:
            known = pc.greater(batch.column("known"), 0)
            answers = batch.filter(known)
            if answers.num_rows:
                ids, keys, first, size = (
                    answers.column(c).to_numpy() for c in ("doc_id", "text_key", "first", "known"))
                yield _stretches(ids, keys, first, first + size)
            waiting.append(pa.Table.from_batches([batch.filter(pc.invert(known))]))
            if sum(t.num_rows for t in waiting) * CHOICE < at_once:
                continue
            table = pa.concat_tables(waiting)
            rank = table.column("rank").to_numpy()
            whole = int(np.searchsorted(rank, rank[-1]))  # the last rank may go on
            if whole:
                yield from sort(table.slice(0, whole))
                waiting = [table.slice(whole)]
            else:
                unfinished = int(rank[-1])
                yield from sort(table)
                waiting = []
        table = pa.concat_tables(waiting) if waiting else None
        if table is not None and table.num_rows:
            yield from sort(table)

    return settle


@F.arrow_udf(T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())]))
def _cut_out(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Remove stretches, which may overlap, from texts."""
    for texts, stretches in batches:
        rows: list[tuple] = []
        for text, some in zip(texts, stretches):
            data, parts, at, spans = (text.as_py() or "").encode(), [], 0, 0
            pairs = (x.to_pylist() for x in some.values.flatten()) if some.is_valid else ((), ())
            for start, end in zip(*pairs):
                if start > at or not spans:
                    parts.append(data[at:start])
                    spans += 1
                at = max(at, end)
            kept = b"".join([*parts, data[at:]])
            rows.append((len(data), len(data) - len(kept), spans, kept))
        columns = zip(*rows) if rows else [()] * 4
        yield pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated(docs: DataFrame, blocks: int = 4, at_once: int = 1 << 17) -> DataFrame:
    """Remove from each text what documents with a smaller ``doc_id`` hold too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches
    removed) and ``kept`` (the bytes left), one row per input row.  A null
    text is empty.  Rows without an id are neither compared nor changed.  Rows
    that share an id take nothing from each other, whatever their texts.
    Texts are read once for each of the ``blocks`` buckets of suffixes, and a
    task sorts about ``at_once`` suffixes at a time.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    whole = texts.where("doc_id is not null and octet_length(text) >= " + str(LENGTH))
    found = reduce(DataFrame.unionAll, [
        stage(whole.mapInArrow(_bucket(block, blocks), "rank bigint, doc_id bigint, text_key bigint, "
                                                       "first bigint, known int, bytes binary")
              .repartition("rank").sortWithinPartitions("rank")
              .mapInArrow(_sort_bucket(at_once), "doc_id bigint, text_key bigint, start bigint, end bigint, content binary"),
              "repeated-strings")
        for block in range(blocks)
    ])
    # Strings of very frequent ranks were sorted in several runs, each of which left its first ones.
    leading = found.where("content is not null")
    least = leading.groupBy("content").agg(F.min("doc_id").alias("least"))
    later = leading.join(least, "content").where("doc_id > least").select("doc_id", "text_key", "start", "end")
    stretches = (found.where("content is null").drop("content").unionAll(later).groupBy("doc_id", "text_key")
                 .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("stretches")))  # of one text
    return (texts.join(stretches, ["doc_id", "text_key"], "left")
            .select("doc_id", _cut_out("text", "stretches").alias("c")).select("doc_id", "c.*"))
