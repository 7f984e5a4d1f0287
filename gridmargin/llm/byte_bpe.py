"""Byte-level BPE with a segment tree per piece.

A text is split into pieces and every piece merged on its own.  A segment
tree over the piece's byte positions stores, at its root, the lowest merge
rank of two neighbouring tokens and the leftmost place that has it.  A merge
changes the leaves of the merged pair and its live neighbours and repairs
their ancestors, so it costs logarithmic time however long the piece is.
Many pieces are merged in step, one array operation for all of them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Splits text into contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same split for texts of Latin letters, plain digits and common signs only, where the
# standard library's faster matcher draws the same borders.
_LATIN_SPLIT = re.compile(
    r"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
_NOT_LATIN = re.compile("[^\t-\r -\u007e\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u024f\u2010-\u2027]")

_SPLIT = regex.compile(SPLIT_PATTERN)


def split_pieces(text: str) -> list[str]:
    """The pieces of a text that are merged on their own."""
    return (_SPLIT if _NOT_LATIN.search(text) else _LATIN_SPLIT).findall(text)


_NONE = np.iinfo(np.int64).max
_CACHED_BYTES = 1 << 25  # a worker forgets its merged pieces beyond this size
_ENTRY = 200  # bytes of a cached piece beside its characters and ids
_CELLS = 1 << 16  # leaves of the trees built at once, few enough for the processor's cache


class Vocabulary:
    """Token bytes by rank, and the rank of every pair of tokens that forms another."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.merged: dict[str, bytes] = {}
        self.held = 0

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair forms, or _NONE."""
        if not len(self.pairs):
            return np.full(len(left), _NONE)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], _NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes (a power of two), each packed as uint32."""
        count, row = len(pieces), width + 1  # one more column stands for "no neighbour"
        sizes = np.fromiter(map(len, pieces), np.int64, count)
        place = np.arange(width)
        live = np.zeros((count, row), bool)
        live[:, :width] = place < sizes[:, None]
        ids = np.zeros((count, row), np.int64)
        ids[live] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, row + 1), (count, 1))
        after[np.arange(count), sizes - 1] = width
        after[:, width] = width
        before = np.tile(np.arange(-1, width), (count, 1))
        before[:, 0] = width

        def key(r: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Rank and place of the pair that starts at a position, as one number."""
            right = after[r, at]
            rank = self.rank(ids[r, at], ids[r, right])
            return np.where((at < width) & (right < width) & (rank < _NONE), rank * width + at, _NONE)

        tree = np.full((count, 2 * width), _NONE)
        r, at = np.nonzero(live)
        tree[r, width + at] = key(r, at)
        for level in range(width.bit_length() - 2, -1, -1):
            lo = 1 << level
            below = tree[:, 2 * lo:4 * lo]
            tree[:, lo:2 * lo] = np.minimum(below[:, ::2], below[:, 1::2])
        r = np.arange(count)
        while len(r := r[tree[r, 1] < _NONE]):
            rank, at = np.divmod(tree[r, 1], width)
            gone = after[r, at]
            ids[r, at] = rank
            live[r, gone] = False
            after[r, at] = after[r, gone]
            before[r, after[r, at]] = at
            left = before[r, at]
            tree[r, width + at] = key(r, at)
            tree[r, width + gone] = _NONE
            has = left < width
            tree[r[has], width + left[has]] = key(r[has], left[has])
            nodes = [width + at, width + gone, np.where(has, width + left, width + at)]
            for _ in range(width.bit_length() - 1):
                nodes = [n >> 1 for n in nodes]
                for n in nodes:
                    tree[r, n] = np.minimum(tree[r, 2 * n], tree[r, 2 * n + 1])
        flat = ids[live].astype("<u4").tobytes()
        ends = (live.sum(axis=1).cumsum() * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each non-empty piece; a piece that is itself a token is that token."""
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, where in by_width.items():
            step = max(1, _CELLS // width)
            for lo in range(0, len(where), step):
                some = where[lo:lo + step]
                for i, ids in zip(some, self._merge([pieces[i] for i in some], width)):
                    out[i] = ids
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [split_pieces(text) for text in texts]
        if self.held > _CACHED_BYTES:
            self.merged.clear()
            self.held = 0
        new = list(set().union(*split) - self.merged.keys())
        ids = self.encode_pieces([piece.encode() for piece in new])
        self.merged.update(zip(new, ids))
        self.held += sum(map(len, new)) + sum(map(len, ids)) + _ENTRY * len(new)
        return [b"".join(map(self.merged.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        """Bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_vocabularies: dict[int, Vocabulary] = {}


def _vocabulary(ranks: Broadcast) -> Vocabulary:
    """The worker's copy, built once."""
    if id(ranks.value) not in _vocabularies:
        _vocabularies.clear()
        _vocabularies[id(ranks.value)] = Vocabulary(ranks.value)
    return _vocabularies[id(ranks.value)]


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Read a rank file on the driver for all tasks; its size is that of the vocabulary."""
    return spark.sparkContext.broadcast(read_ranks(path))


def _in_parts(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str]]:
    """Texts in lists of about ``size`` characters, to bound the pieces held at once."""
    part, held = [], 0
    for text in texts.fill_null("").to_pylist():
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    yield part


def encode(text: str | Column, ranks: Broadcast) -> Column:
    """Token ids of whole texts, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens.  Strings that look like special
    tokens are ordinary text.
    """
    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks)
        for texts in batches:
            yield pa.array([ids for part in _in_parts(texts) for ids in vocabulary.encode(part)],
                           pa.binary())

    return packed(text)


def encode_and_decode(text: str | Column, ranks: Broadcast) -> Column:
    """Struct (ids, decoded): ``encode`` and ``decode`` of its ids, in one Python worker instead of two."""
    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks)
        for texts in batches:
            ids = pa.array([x for part in _in_parts(texts) for x in vocabulary.encode(part)], pa.binary())
            decoded = pa.array([vocabulary.decode(x.as_buffer()) for x in ids], pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return both(text)


def decode(ids: str | Column, ranks: Broadcast) -> Column:
    """Bytes that packed ids stand for; null stays null."""
    @F.arrow_udf("binary")
    def unpacked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks)
        for packed in batches:
            yield pa.array([None if x is None else vocabulary.decode(x) for x in packed.to_pylist()],
                           pa.binary())

    return unpacked(ids)
