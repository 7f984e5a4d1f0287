"""Best-fit packing of token pieces into sequences, in rounds of ever fewer tasks.

Each task packs its own items best-fit, largest first.  Nearly full bins are
done.  An underfull bin is an item of the next round, where fewer tasks see
the leftovers of several earlier ones.  Rounds end when they no longer save a
sequence, so leftovers that cannot be combined are never gathered in one
task.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from gridmargin.llm.staging import stage

_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def token_ids(text: str | Column, ranks_path: str, end_of_text: int) -> Column:
    """Ids of whole texts and a closing id, packed as little-endian unsigned 32-bit integers.

    ``ranks_path`` is a file every worker can open.  Null is an empty text.
    Strings that look like special tokens are ordinary text.
    """
    closing = end_of_text.to_bytes(4, "little")

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if ranks_path not in _ENCODINGS:
            _ENCODINGS[ranks_path] = tiktoken.Encoding(
                os.path.basename(ranks_path), pat_str=SPLIT_PATTERN,
                mergeable_ranks=read_ranks(ranks_path), special_tokens={})
        encode = _ENCODINGS[ranks_path].encode_ordinary
        for texts in batches:
            yield pa.array([np.array(encode(text or ""), "<u4").tobytes() + closing
                            for text in (x.as_py() for x in texts)], pa.binary())

    return packed(text)


def cut(ids: Column, capacity: int) -> Column:
    """Pieces (piece, start, length, ids_crc32) of packed ids; only the first may be short."""
    n = F.octet_length(ids).cast("long") / 4
    first = F.pmod(n.cast("long") - 1, F.lit(capacity)) + 1

    def piece(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(first + (i - 1) * capacity).cast("long")
        length = F.when(i == 0, first).otherwise(F.lit(capacity)).cast("long")
        return F.struct(i.cast("int").alias("piece"), start.alias("start"), length.alias("length"),
                        F.crc32(F.substring(ids, (start * 4 + 1).cast("int"), (length * 4).cast("int")))
                        .alias("ids_crc32"))

    return F.transform(F.sequence(F.lit(0), F.ceil(n / capacity).cast("int") - 1), piece)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, packed largest first into the fullest bin that has room."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms = 0  # bit r is set while a bin has room r
    made = 0
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, made
            made += 1
        bins[i], offsets[i] = bin_, capacity - room
        left = room - size
        if left:
            open_bins[left].append(bin_)
            rooms |= 1 << left
    return bins, offsets


def _merge_bins(capacity: int, slack: int) -> Callable:
    """One task's round over rows (item, length, sequence_id, offset)."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        length, old, offset = (table.column(c).to_numpy() for c in ("length", "sequence_id", "offset"))
        ids, member = np.unique(old, return_inverse=True)
        sizes = np.bincount(member, length).astype(np.int64)
        bins, shift = best_fit(sizes, capacity)
        name = np.full(bins.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(name, bins, ids)
        full = np.bincount(bins, sizes) >= capacity - slack
        yield pa.RecordBatch.from_arrays(
            [table.column("item").combine_chunks(), pa.array(length),
             pa.array(name[bins][member]), pa.array(offset + shift[member]),
             pa.array(full[bins][member])],
            ["item", "length", "sequence_id", "offset", "done"])

    return merge


def pack(items: DataFrame, capacity: int, items_per_task: int = 100_000, slack: int = 8) -> DataFrame:
    """Place rows (item, length) into sequences: adds ``sequence_id`` and ``offset``.

    ``item`` is a unique number and ``length`` at most ``capacity``.  Bins
    with at most ``slack`` free places are not opened again.
    """
    schema = "item bigint, length bigint, sequence_id bigint, offset bigint, done boolean"
    left = items.select(F.col("item").cast("long"), F.col("length").cast("long"),
                        F.col("item").cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rows, bins = left.count(), None
    parts = []
    while True:
        tasks = -(-rows // items_per_task) or 1
        packed = stage(left.repartition(tasks, "sequence_id")
                       .mapInArrow(_merge_bins(capacity, slack), schema), "packing-round")
        parts.append(packed.where("done"))
        left = packed.where("not done").drop("done")
        now = left.agg(F.count("*").alias("rows"), F.count_distinct("sequence_id").alias("bins")).first()
        if now.bins <= 1 or tasks == 1 or now.bins == bins:
            break
        rows, bins = now.rows, now.bins
    parts.append(packed.where("not done"))
    return reduce(DataFrame.unionAll, parts).drop("done")


def pack_documents(docs: DataFrame, ranks_path: str, end_of_text: int, capacity: int = 1024) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Only documents longer than
    a sequence are cut.  A null or empty text is a piece of the closing id
    alone; repeated rows are packed as often as they occur; no rows give none.
    """
    ids = docs.select("doc_id", token_ids(docs["text"], ranks_path, end_of_text).alias("ids"))
    pieces = stage(ids.select("doc_id", F.explode(cut(F.col("ids"), capacity)).alias("p"))
                   .select("doc_id", "p.*", F.monotonically_increasing_id().alias("item")), "packing-pieces")
    whole = pieces.where(F.col("length") == capacity)
    short = pieces.where(F.col("length") < capacity)
    placed = pack(short.select("item", "length"), capacity).drop("length")
    return (whole.withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")})
            .unionByName(short.join(placed, "item")).drop("item"))
