"""Byte-level BPE through a table of distinct words.

Texts repeat their words, so each distinct word is encoded only once.  Texts
are split in large blocks; a block keeps its distinct words and, as numbers,
the order in which they stand.  The table of distinct words is spread over the
tasks: every word has one that owns it, where the words of all blocks meet and
get their token ids.  The ids return to the blocks and are put in the places of
their words.

Decoding goes the other way: ids are joined with the table of pieces, which
then take their places.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmargin.llm.byte_bpe import split_pieces

BLOCK = 1 << 24  # characters of text in a block; a longer text is a block of its own
_PART = 1 << 20  # characters split at once
_LONG_WORD = 256  # symbols from which a heap finds the next merge
_NO_MERGE = 1 << 60


@dataclass
class WordEncoder:
    """Token ids of single bytes, the rank of every merge, and tokens that are matched whole."""

    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]  # pair of tokens -> rank of its merge
    tokens: list[int]  # rank -> merged token
    whole: dict[str, int]

    def encode(self, word: str) -> list[int]:
        """Ids of one word: always the merge of lowest rank next, the leftmost of equal ones."""
        if word in self.whole:
            return [self.whole[word]]
        ids = [self.byte_ids[b] for b in word.encode()]
        if len(ids) > _LONG_WORD:
            return self._encode_long(ids)
        rank, tokens = self.ranks.get, self.tokens
        ranks = [rank(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < _NO_MERGE:
            i = ranks.index(least)
            ids[i:i + 2] = [tokens[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), _NO_MERGE)
        return ids

    def _encode_long(self, ids: list[int]) -> list[int]:
        """The same in n log n steps: a heap of possible merges over a linked list."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j] = self.tokens[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (pair := (ids[k], ids[after[k]])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], k, *pair))
        return [i for i in ids if i >= 0]


def _byte_characters() -> list[str]:
    """The character that stands for each byte in the file: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def read_tokenizer(path: str) -> tuple[WordEncoder, pa.Array]:
    """The encoder and the table of pieces (the bytes of every id, null where there is none), from a tokenizer file in JSON with a byte-level vocabulary."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, characters = content["model"]["vocab"], _byte_characters()
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
    ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
    tokens = [vocabulary[a + b] for a, b in pairs]
    whole = {t["content"]: t["id"] for t in content["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(characters)}
    pieces = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if token not in whole}
    pieces |= {i: token.encode() for token, i in whole.items()}
    return (WordEncoder([vocabulary[c] for c in characters], ranks, tokens, whole),
            pa.array([pieces.get(i) for i in range(max(pieces) + 1)], pa.large_binary()))


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers, compressed as all their lowest bytes, then the next ones."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def _numbers(planes: bytes) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(planes), np.uint8)
    return np.ascontiguousarray(flat.reshape(4, -1).T).view("<u4").ravel()


def _packed(values: list[bytes]) -> tuple[bytes, bytes]:
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    return _planes(sizes), zstandard.ZstdCompressor(1).compress(b"".join(values))


def _unpacked(sizes: bytes, data: bytes) -> list[bytes]:
    ends, data = np.cumsum(_numbers(sizes), dtype=np.int64).tolist(), zstandard.ZstdDecompressor().decompress(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


# Rows of blocks: either the block itself with its documents, or those of its words that one task owns.
_BLOCKS = T.StructType([
    T.StructField("home", T.LongType()), T.StructField("owner", T.IntegerType()), T.StructField("steps", T.BinaryType()),
    T.StructField("sizes", T.BinaryType()), T.StructField("data", T.BinaryType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())), T.StructField("ends", T.ArrayType(T.LongType()))])


def _rows(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"home": pa.int64(), "owner": pa.int32(), "steps": pa.binary(), "sizes": pa.binary(), "data": pa.binary(),
             "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int64())}
    return pa.RecordBatch.from_pydict({c: pa.array([r.get(c) for r in rows], kind) for c, kind in kinds.items()})


def _split_blocks(whole: list[str], owners: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of documents: their distinct words, the most frequent first, and the order of all words."""
    special = regex.compile("(" + "|".join(map(regex.escape, sorted(whole, key=len, reverse=True))) + ")") if whole else None

    def words(text: str) -> list[str]:
        if special is None or not special.search(text):
            return split_pieces(text)
        parts = special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else split_pieces(part))]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[pa.Scalar] = []
        ends: list[int] = []
        parts: list[pa.Array] = []
        some: list[str] = []
        size = waiting = done = total = 0

        def block() -> pa.RecordBatch:
            coded = pa.chunked_array([*parts, pa.array(some, pa.string())]).combine_chunks().dictionary_encode()
            if isinstance(coded, pa.ChunkedArray):
                coded = coded.combine_chunks()
            numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(-np.bincount(numbers, minlength=len(coded.dictionary)), kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            words = coded.dictionary.take(pa.array(order)).cast(pa.binary()).to_pylist()
            owner = np.fromiter((zlib.crc32(w) % owners for w in words), np.int64, len(words))
            home = TaskContext.get().partitionId() << 32 | done
            rows = [{"home": home, "owner": home % owners, "data": _planes(place[numbers]), "doc_ids": ids, "ends": ends}]
            for one in np.unique(owner).tolist():
                own = np.flatnonzero(owner == one)
                sizes, data = _packed([words[i] for i in own])
                rows.append({"home": home, "owner": one, "steps": _planes(np.diff(own, prepend=0)), "sizes": sizes, "data": data})
            return _rows(rows)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = words(text.as_py() or "")
                some += found
                total += len(found)
                ids.append(doc_id)
                ends.append(total)
                length = len(text.as_py() or "")
                size, waiting = size + length, waiting + length
                if waiting >= _PART:
                    parts.append(pa.array(some, pa.string()))
                    some, waiting = [], 0
                if size >= BLOCK:
                    yield block()
                    done += 1
                    ids, ends, parts, some, size, waiting, total = [], [], [], [], 0, 0, 0
        if ids:
            yield block()

    return split


def _in_places(values: pa.Array, places: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values put one after the other as ``places`` says, cut at ``ends``."""
    laid = values.cast(pa.large_binary()).take(pa.array(places))
    offsets = np.frombuffer(laid.buffers()[1], np.int64)[laid.offset:laid.offset + len(laid) + 1]
    cuts = np.append(0, offsets[ends] if len(laid) else np.zeros(len(ends), np.int64))
    data = laid.buffers()[2] if len(laid) else None
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(cuts), data or pa.py_buffer(b"")])


def _encode_words(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put the token ids of words in their place; each distinct word of a task is encoded once."""
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["doc_ids"] is None:
                    words = _unpacked(row["sizes"], row["data"])
                    table.update((w, np.array(shared.value.encode(w.decode()), "<u4")) for w in set(words) - table.keys())
                    ids = [table[w] for w in words]
                    row["sizes"] = _planes(np.fromiter(map(len, ids), np.int64, len(ids)))
                    row["data"] = _planes(np.concatenate(ids))
                yield _rows([row])

    return encode_words


def _join_back(rows: pa.Table) -> pa.Table:
    """Token ids of a block's documents from those of its distinct words."""
    block, numbers, sizes, data = None, [np.empty(0, np.int64)], [np.empty(0, np.int64)], [b""]
    for row in rows.to_pylist():
        if row["doc_ids"] is not None:
            block = row
        else:
            numbers.append(np.cumsum(_numbers(row["steps"]), dtype=np.int64))
            sizes.append(_numbers(row["sizes"]).astype(np.int64))
            data.append(_numbers(row["data"]).tobytes())
    offsets = np.append(0, np.cumsum(np.concatenate(sizes)) * 4)
    ids = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(data))])
    at = np.argsort(np.concatenate(numbers))
    found = _in_places(ids, at[_numbers(block["data"])], np.array(block["ends"]))
    return pa.table({"doc_id": pa.array(block["doc_ids"], pa.int64()), "ids": found.cast(pa.binary())})


def _encoded_blocks(docs: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Blocks of documents and their encoded words, to be joined by ``home``."""
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(encoder)  # bounded by the vocabulary
    return (texts.mapInArrow(_split_blocks(list(encoder.whole), owners), _BLOCKS).repartition(owners, "owner")
            .mapInArrow(_encode_words(shared), _BLOCKS))


def encode(docs: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Rows (doc_id, ids) with the token ids of whole texts, packed as little-endian 32-bit integers.

    One row per input row, whatever its ``doc_id``.  Null and empty texts have
    no tokens.  Where a text holds the string of an added token, that token
    stands for it.  ``docs`` must come in the same order when a lost task is
    repeated, as rows read from files do; write computed ones to a table first.
    """
    return _encoded_blocks(docs, encoder).groupBy("home").applyInArrow(_join_back, "doc_id bigint, ids binary")


def _laid_pieces(packed: pa.Array, pieces: pa.Array) -> pa.Array:
    """The pieces that packed ids join with, put together for each document."""
    filled = packed.fill_null(b"").cast(pa.large_binary())
    bounds = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", "<u4")[bounds[0] // 4:bounds[-1] // 4]
    if len(data) and (data.max() >= len(pieces) or pieces.take(pa.array(np.unique(data))).null_count):
        raise ValueError("unknown token ids")
    return _in_places(pieces, data, (bounds[1:] - bounds[0]) // 4).cast(pa.binary())


def decode(tokens: DataFrame, pieces: pa.Array) -> DataFrame:
    """Rows (doc_id, ids, decoded) with the bytes that packed token ids stand for.

    Ids are joined with ``pieces``, the table of pieces by id, which is as
    small as the vocabulary and sent to every task.  An id without a piece is
    an error.  Null ids decode to nothing.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(pieces)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _laid_pieces(batch.column("ids"), shared.value)],
                                             ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(joined, "doc_id bigint, ids binary, decoded binary")


def encode_and_decode(docs: DataFrame, encoder: WordEncoder, pieces: pa.Array) -> DataFrame:
    """``decode`` of ``encode``, with one Python process less in each task."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def joined(rows: pa.Table) -> pa.Table:
        tokens = _join_back(rows)
        return tokens.append_column("decoded", _laid_pieces(tokens.column("ids").combine_chunks(), shared.value))

    return _encoded_blocks(docs, encoder).groupBy("home").applyInArrow(
        joined, "doc_id bigint, ids binary, decoded binary")
